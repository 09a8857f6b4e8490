"""Crew planning: whole jobs against reference SQL, and their operators against plain recomputation on small rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crewline.jobs import planning as P
from crewline.operators import chains
from crewline.operators.intervals import join_holding_intervals, last_known
from crewline.plans.leg_repair import leg_flight_repair
from crewline.plans.open_seats import fill_open_seats
from crewline.plans.swap_chains import crew_swap_chains
from tests.oracle import assert_same

EXACT = [
    (P.seat_holder_intervals, P.SEAT_HOLDER_INTERVALS_SQL),
    (P.rest_alerts, P.REST_ALERTS_SQL),
    (P.crew_swap_chains, P.CREW_SWAP_CHAINS_SQL),
    (P.flight_state_at_assignment, P.FLIGHT_STATE_SQL),
    (P.delay_knock_on, P.DELAY_KNOCK_ON_SQL),
    (P.leg_flight_repair, P.LEG_FLIGHT_REPAIR_SQL),
    (P.duty_periods, P.DUTY_PERIODS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_job_equals_its_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), data, sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_open_seats(spark, request, folder):
    data = request.getfixturevalue(folder)
    gaps = P.roster_gaps_by_base(spark, data).cache()
    assert_same(gaps.drop("taken_by"), data, P.ROSTER_GAPS_SQL)
    rows = gaps.collect()
    assert any(r.taken_by for r in rows) and all(r.rested for r in rows if r.taken_by)


def far_apart(a, b, rest=600):
    return a[1] + rest * 60 <= b[0] or b[1] + rest * 60 <= a[0]


@pytest.mark.parametrize("share_people", [5000, 3])
def test_nobody_gets_trips_too_close_and_no_fillable_seat_stays_open(spark, share_people):
    rng = random.Random(share_people)
    trip = lambda: (lambda s: (s, s + rng.randint(1, 60) * 3600))(rng.randint(0, 400) * 3600)
    pools = [(str(p), base, "2026-10", "CA") for p in range(25) for base in rng.sample(["YYC", "YVR", "YYZ"], rng.randint(1, 2))]
    held = [(str(p), *trip()) for p in range(20) for _ in range(rng.randint(0, 5))]
    seats = [(n, *trip(), rng.choice(["YYC", "YVR", "YYZ", "ABC"]), "2026-10", "CA") for n in range(150)]
    pool = "BASE string, BID_DATE string, PAIRING_POSITION string"
    found = {r.seat: r for r in fill_open_seats(
        spark.createDataFrame(seats, f"seat long, start long, end long, {pool}"), spark.createDataFrame(held, "CREW_ID string, start long, end long"),
        spark.createDataFrame(pools, f"CREW_ID string, {pool}"), share_people=share_people).collect()}
    own = {p: [h[1:] for h in held if h[0] == p] for p, *_ in pools}
    rested = {n: {p for p, b, *_ in pools if b == base and all(far_apart((s, e), t) for t in own[p])} for n, s, e, base, *_ in seats}
    times = {n: (s, e) for n, s, e, *_ in seats}
    given = {p: [times[n] for n, r in found.items() if r.taken_by == p] for p in own}
    for n, people in rested.items():
        row = found.get(n)
        assert (row.rested if row else 0) == len(people)
        if row and row.taken_by:
            assert row.taken_by in people
        else:
            assert not any(all(far_apart(times[n], t) for t in given[p]) for p in people)
    assert all(far_apart(a, b) for trips in given.values() for i, a in enumerate(trips) for b in trips[:i])


def test_moments_in_intervals(spark):
    rng = random.Random(4)
    key = lambda: rng.choice(["a", "b", None])
    spans = [(key(), s := rng.randint(-500, 500), s + rng.choice([0, 1, 7, 10, 80, 4000]), i) for i in range(120)] + [("a", -10**9, 10**9, -1)]
    moments = [(key(), rng.randint(-600, 900), i) for i in range(150)]
    found = join_holding_intervals(spark.createDataFrame(moments, "k string, at long, m long"),
                                   spark.createDataFrame(spans, "k string, since long, until long, i long"), ["k"], "at", "since", "until", block=10)
    want = sorted((m, i) for k, at, m in moments for k2, s, e, i in spans if k == k2 and s <= at < e)
    assert sorted((r.m, r.i) for r in found.collect()) == want


@pytest.mark.parametrize("run", [3, 4096])
def test_last_known_version(spark, run):
    rng = random.Random(run)
    key = lambda: rng.choice(["hot", "hot", "hot", "b", None])
    versions = [(key(), rng.randint(0, 60), i) for i in range(80)]
    questions = [(key(), rng.choice([None, *range(-5, 70)]), i) for i in range(120)]
    found = last_known(spark.createDataFrame(questions, "k string, at int, q int"), spark.createDataFrame(versions, "k string, at int, v int"),
                       ["k"], ["at"], [F.col("known.v").desc()], "known", run)
    want = {q: max(((a, -v) for k2, a, v in versions if k2 == k and at is not None and a <= at), default=None) for k, at, q in questions}
    assert {r.q: r.known and (r.known.at, -r.known.v) for r in found.collect()} == want


def test_last_known_shuffles_rows_by_run_and_null_keys_match(spark):
    versions = spark.createDataFrame([(None, "a", 1, 10), (None, "a", 2, 20), ("a", None, 1, 30)], "k string, l string, at int, v int")
    questions = spark.createDataFrame([(q, k, l, at) for q, (k, l, at) in enumerate(
        [(None, "a", 1), *[(None, "a", 5)] * 6, ("a", None, 3), (None, None, 3), ("a", "a", 3), (None, "a", None)])], "q int, k string, l string, at int")
    found = last_known(questions, versions, ["k", "l"], ["at"], [F.col("known.v").desc()], "known", 2)
    assert found.columns == ["q", "k", "l", "at", "known"]
    assert {r.q: r.known and r.known.v for r in found.collect()} == {0: 10, **dict.fromkeys(range(1, 7), 20), 7: 30, 8: None, 9: None, 10: None}
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k#" not in plan and "hashpartitioning(coalesce(k#" not in plan


def test_repairs_of_a_leg(spark):
    columns = ("src_seq long, FLIGHT_NO string, DEPARTING_CITY string, ARRIVAL_CITY string, SCHED_DEPARTURE_DATE date, SCHED_ARRIVAL_DATE date, "
               "SCHED_DEPARTURE_TIME string, PAIRING_NO string, PAIRING_DATE date, PAIRING_POSITION string")

    def table(*rows):
        return spark.createDataFrame([(*r, "1", None, "CA") for r in rows], columns.replace(" date", " string")).selectExpr(
            *[f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in columns.split(", ")])

    day, after = "2026-10-31", "2026-11-01"
    flights = table((1, "12", "YYC", "YVR", day, day, "08:00:00"), (2, "12", "YYC", "YVR", after, after, "09:00:00"),
                    (3, None, "YYC", "YVR", day, day, "07:00:00"), (4, "7", "YYZ", None, day, day, "07:00:00"))
    legs = table((10, "12 ", "yyc", "YVR", day, day, "08:10:00"), (11, "12", "YYC", "YVR", day, after, "7:00"),
                 (12, "7", None, "YUL", day, day, None), (13, "7", "YYZ", "YUL", day, after, None), (14, "99", "YYC", "YVR", day, day, "08:00:00"))
    found = {r.src_seq: (r.flight_seq, r.candidates, r.repairs) for r in leg_flight_repair(legs, flights).collect()}
    # 13 lacks only the city that flight 4 doesn't have, 12 would need two missing values.
    assert found == {10: (1, 3, ["FLIGHT_NO", "DEPARTING_CITY"]), 11: (1, 3, ["SCHED_ARRIVAL_DATE"]), 12: (None, 0, []),
                     13: (4, 1, ["ARRIVAL_CITY", "SCHED_ARRIVAL_DATE"]), 14: (3, 1, ["FLIGHT_NO"])}


def test_long_chains_and_rings_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(chains, "written", lambda df, name, write=chains.written: rounds.append(name) or write(df, name))
    line, ring = random.Random(3).sample(range(2000), 1001), list(range(3000, 3007))
    rows = [*zip(line, line[1:]), (line[-1], None), *zip(ring, ring[1:] + ring[:1]), (5000, None), (6000, 6000)]
    found = {r.n: tuple(r)[1:] for r in chains.follow_links(spark.createDataFrame(rows, "n long, following long"), "n", "following").collect()}
    want = {n: (line[-1], 1000 - i, False) for i, n in enumerate(line)} | {n: (3000, 7, True) for n in ring}
    assert found == want | {5000: (5000, 0, False), 6000: (6000, 1, True)}
    assert len(rounds) <= 13


def test_who_takes_the_seat_that_a_move_leaves_empty(spark):
    """People and times are made up for the test."""
    rows = [("1", "CA", "a", 0, 10), ("2", "CA", "b", 0, 12), ("1", "CA", "b", 12, None), ("3", "CA", "c", 0, 15), ("2", "CA", "c", 15, None),
            ("3", "CA", "reserve", 20, None), ("4", "FO", "d", 0, 9), ("5", "FO", "e", 0, 9), ("4", "FO", "e", 9, None), ("5", "FO", "d", 9, None),
            ("6", "CA", "f", 0, 3), ("7", "FA", "g", 0, 3)]
    held = spark.createDataFrame(rows, "PAIRING_NO string, PAIRING_POSITION string, CREW_ID string, held_from long, held_to long").selectExpr(
        "PAIRING_NO", "date'2026-10-31' PAIRING_DATE", "PAIRING_POSITION", "CREW_ID", "held_from", "held_to")
    found = {(r.PAIRING_NO, r.CREW_ID): (r.moves, r.last_pairing_no, r.filled_by, r.traded) for r in crew_swap_chains(held).collect()}
    assert found == {("1", "a"): (2, "3", "reserve", False), ("4", "d"): (2, "4", None, True), ("6", "f"): (0, "6", None, False)}
