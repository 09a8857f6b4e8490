"""The roster's business constants and the two rule sets built from them.

Every constant here is a default; jobs and stages take a ``RosterRules`` so that a team can run,
for example, the strict seat rule in an incremental load.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Crew IDs that are placeholders rather than people (exact text, not numbers): 1-15, 17-21, 25, 31-37.
EXCLUDED_CREW_IDS = (
    "1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12", "13", "14", "15",
    "17", "18", "19", "20", "21",
    "25",
    "31", "32", "33", "34", "35", "36", "37",
)

# Seats that one person holds (captain, first officer, relief officer).
SINGLE_SEATS = ("CA", "FO", "RO")
# Cabin seats that several people hold at once.
SHARED_SEATS = ("FA", "JL", "KS", "JS", "LP", "KL")

# Transaction codes that take a person off an assignment.
DROP_CODES = ("DRP", "TTD", "1SK", "PAY", "TSD", "REM", "VC2", "FAR", "OEP", "5SK", "NQM", "FLP", "VC4")

# Equipment whose pilot seats keep only the newest-assigned holders.
FLEET_717 = "717"

# Leg key columns shared by several stages.
CITIES = ("DEPARTING_CITY", "ARRIVAL_CITY")
SEAT = ("PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION")

# Columns that identify a roster row in the target; incremental loads anti-join on them.
ROSTER_MATCH_KEY = (
    "PAIRING_NO", "PAIRING_DATE", "PAIRING_POSITION", "DEPARTING_CITY", "ARRIVAL_CITY", "FLIGHT_NO",
    "FLIGHT_DATE", "SCHED_DEPARTURE_DATE", "SCHED_ARRIVAL_DATE", "CREW_ID", "CREW_INDICATOR",
)


@dataclass(frozen=True)
class RosterRules:
    """How legs and seats are judged.

    ``deadhead``: ``"loose"`` treats a missing deadhead marker as ``C`` and keeps ``C`` rows as
    operating; ``"strict"`` keeps only legs whose marker is missing.
    ``seat_lock``: when true, a single seat keeps only its newest holders, shared seats keep all
    holders and any other position is dropped.
    ``open_seat_buckets``: into how many buckets the assignments without a crew ID are split before
    their newest versions are found (see ``latest_per_key``).
    """

    deadhead: str = "loose"
    seat_lock: bool = False
    excluded_crew: tuple[str, ...] = EXCLUDED_CREW_IDS
    single_seats: tuple[str, ...] = SINGLE_SEATS
    shared_seats: tuple[str, ...] = SHARED_SEATS
    fleet: str = FLEET_717
    active_status: str = "A"
    flight_status: str = "A"
    open_seat_buckets: int = 32

    def __post_init__(self):
        if self.deadhead not in ("loose", "strict"):
            raise ValueError("deadhead must be 'loose' or 'strict'")

    def with_(self, **changes) -> RosterRules:
        return replace(self, **changes)


LOOSE = RosterRules()
STRICT = RosterRules(deadhead="strict", seat_lock=True)
