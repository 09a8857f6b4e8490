"""A small made-up airline whose rosters are known row by row.

Each flight pins one rule: ties, late deadheads, seat rules, null keys, retimed flights and so on.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import Counter

from pyspark.sql import functions as F

from crewline.jobs.loads import working_table
from crewline.plans import audits as A
from crewline.plans import loads as Ld
from crewline.plans.roster import roster_from_sources
from crewline.plans.rules import LOOSE
from crewline.session import written

DAY = dt.date(2024, 11, 1)
RANGE, MONTHS = ("2024-10-01", "2024-11-30"), ("2024-10", "2024-11")
#: What a column holds unless the tables below say otherwise. Empty fields are null.
DEFAULTS = {"UPDATE_DATE": dt.date(2024, 10, 30), "DEPARTING_CITY": "AAA", "SCHED_ARRIVAL_TIME": "09:30:00",
            "BID_PERIOD": "2024-11", "EQUIPMENT_CODE": None}
TABLES = {
    "flight_history": """
src_seq,FLIGHT_NO,ARRIVAL_CITY,SCHED_DEPARTURE_TIME_RAW,EQUIPMENT,SEGMENT_STATUS,UPDATE_TIME
1,1,BBB,08:00:00,321,A,09:00:00
2,1,BBB,08:00:00,330,A,10:00:00
3,1,BBB,08:00:00,787,A,10:00:00
4,1,BBB,08:00:00,321,X,11:00:00
5,2,BBB,08:00:00,330,A,10:00:00
6,3,BBB,08:00:00,330,A,10:00:00
7,4,BBB,08:00:00,717,A,10:00:00
8,5,BBB,08:00:00,330,A,10:00:00
9,6,,08:00:00,330,A,10:00:00
10,7,BBB,08:00:00,330,A,10:00:00
11,7,BBB,08:30:00,330,A,11:00:00
12,8,BBB,08:05:00,330,A,10:00:00
13,9,BBB,08:50:00,330,A,10:00:00
""",
    "flight_leg": """
src_seq,PAIRING_NO,PAIRING_POSITION,FLIGHT_NO,ARRIVAL_CITY,SCHED_DEPARTURE_TIME,CREW_INDICATOR,DEADHEAD,UPDATE_TIME
1,P1,CA,1,BBB,08:00:00,P,,10:00:00
2,P1,FO,1,BBB,08:00:00,P,,10:00:00
3,P2,CA,2,BBB,08:00:00,P,,10:00:00
4,P2,CA,2,BBB,08:00:00,P,D,11:00:00
5,P2,FO,2,BBB,08:00:00,P,C,10:00:00
6,P3,CA,3,BBB,08:00:00,P,,10:00:00
7,P4,CA,4,BBB,08:00:00,P,,10:00:00
8,P4,FA,4,BBB,08:00:00,P,,10:00:00
9,P5,FA,5,BBB,08:00:00,FA,,10:00:00
10,P5,XX,5,BBB,08:00:00,FA,,10:00:00
11,P6,CA,6,,08:00:00,P,,10:00:00
12,P7,CA,7,BBB,08:30:00,P,,10:00:00
13,P8,CA,8,BBB,08:05:00,P,,10:00:00
14,P8,CA,9,BBB,08:50:00,P,,11:00:00
""",
    "master_pairing": """
src_seq,PAIRING_NO,PAIRING_POSITION,CREW_ID,CREW_INDICATOR,PAIRING_STATUS,UPDATE_TIME
1,P1,CA,101,P,A,10:00:00
2,P1,FO,102,P,A,10:00:00
3,P1,FO,102,P,A,10:00:00
4,P2,CA,201,P,A,10:00:00
5,P2,FO,202,P,A,10:00:00
6,P3,CA,301,P,A,10:00:00
7,P3,CA,302,P,A,11:00:00
8,P4,CA,401,P,A,10:00:00
9,P4,CA,402,P,A,11:00:00
10,P4,CA,403,P,A,11:00:00
11,P4,FA,404,FA,A,10:00:00
12,P4,FA,405,FA,A,11:00:00
13,P5,FA,501,FA,A,10:00:00
14,P5,FA,501,FA,I,11:00:00
15,P5,FA,502,FA,A,
16,P5,FA,502,FA,I,23:00:00
17,P5,FA,7,FA,A,10:00:00
18,P5,FA,16,FA,A,10:00:00
19,P5,FA,,FA,A,10:00:00
20,P5,XX,503,FA,A,10:00:00
21,P6,CA,601,P,A,10:00:00
22,P7,CA,701,P,A,10:00:00
23,P8,CA,801,P,A,10:00:00
""",
    "master_schedule": """
src_seq,CREW_ID,BID_DATE,BASE
1,101,2024-11,AAA
2,101,2024-11,AAA
3,102,2024-10,AAA
4,601,2024-11,AAA
5,601,2024-11,BBB
""",
    "master_history": """
src_seq,PAIRING_NO,PAIRING_POSITION,CREW_ID,TRANSACTION_CODE,UPDATE_TIME
1,P1,CA,101,DRP,12:00:00
2,P1,FO,102,DRP,12:00:00
3,P1,FO,102,ADD,13:00:00
4,P3,CA,302,REM,12:00:00
5,P3,CA,302,DRP,12:00:00
6,P9,CA,999,DRP,12:00:00
""",
}
INCREMENTAL = {"1": ["101", "102"], "2": ["202"], "3": ["301", "302"], "4": ["402", "403", "404", "405"],
               "5": ["16", "502", "503", None], "6": ["601"], "7": ["701"], "9": ["801"]}
REBUILD = {"1": ["101", "102"], "3": ["302"], "4": ["402", "403", "404", "405"], "5": ["16", "502", None], "6": ["601", "601"],
           "7": ["701"], "9": ["801"]}


def source(spark, name):
    rows = []
    for given in csv.DictReader(io.StringIO(TABLES[name].strip())):
        row = []
        for column, kind in A.EXPECTED_SCHEMAS[name]:
            plain = {"string": "x", "date": DAY, "int": 0, "bigint": 0}[kind]
            value = given[column] or None if column in given else DEFAULTS.get(column, plain)
            row.append(int(value) if kind == "bigint" else value)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, ", ".join(f"`{c}` {k}" for c, k in A.EXPECTED_SCHEMAS[name]))


def crew(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.FLIGHT_NO, []).append(r.CREW_ID)
    return {k: sorted(v, key=lambda c: (c is None, c)) for k, v in found.items()}


def test_rosters_loads_and_audits(spark):
    fh, fl, mp, ms, mh = (source(spark, n) for n in TABLES)
    empty = spark.createDataFrame([], ", ".join(f"`{c}` {k}" for c, k in A.EXPECTED_SCHEMAS["roster"]))
    loose = written(roster_from_sources(fh, fl, mp, LOOSE), "golden")
    assert crew(loose) == INCREMENTAL and loose.count() == 16
    assert {r.EQUIPMENT for r in loose.where("FLIGHT_NO = '1'").collect()} == {"330"}
    assert {r.SCHED_DEPARTURE_TIME for r in loose.where("FLIGHT_NO = '7'").collect()} == {"08:00:00"}
    assert {r.CREW_INDICATOR for r in loose.where("CREW_ID = '404'").collect()} == {"P"}
    assert Ld.incremental_load(spark, fh, fl, mp, working_table(spark, empty, "golden"), DAY).rows_appended == 16

    table = working_table(spark, empty, "golden")
    assert Ld.full_rebuild(spark, fh, fl, mp, ms, table, flights=RANGE, pairings=RANGE, months=MONTHS).rows_written == 14
    rebuilt = spark.table(table)
    assert crew(rebuilt) == REBUILD and "EQUIPMENT_CODE" not in rebuilt.columns
    based = Counter((r.CREW_ID, r.BASE) for r in rebuilt.where(F.col("BASE").isNotNull()).collect())
    assert based == Counter([("101", "AAA"), ("601", "AAA"), ("601", "BBB")])
    assert sorted(r.FLIGHT_NO for r in A.single_pilot_audit(rebuilt).collect()) == ["3", "7", "9"]
    false = A.false_active_audit(A.dropped_assignments(mh), rebuilt).collect()
    assert sorted((r.CREW_ID, r.TRANSACTION_CODE) for r in false) == [("101", "DRP"), ("302", "REM")]

    before = rebuilt.count()
    added = Ld.incremental_load(spark, fh, fl, mp, table, DAY)
    assert added.rows_appended == 3 and spark.table(table).count() == before + 3
    new = spark.read.parquet(added.staged)
    assert sorted(r.CREW_ID for r in new.collect()) == ["202", "301", "503"]
    assert spark.table(table).where("CREW_ID IN ('202', '301', '503') AND BASE IS NULL").count() == 3
    assert Ld.incremental_load(spark, fh, fl, mp, table, DAY).rows_appended == 0
