"""Semantics of the operators and roster stages on small rows built here, including odd ones:
ties, missing keys and stamps, malformed times, repeated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crewline.functions.expressions import date_offset, hour_of_day, not_in_list, version_stamp
from crewline.operators import columns as C
from crewline.operators import joins as J
from crewline.operators import sequence as Q
from crewline.operators import versions as V
from crewline.plans import audits as A
from crewline.plans import roster as R
from crewline.plans.rules import LOOSE, STRICT

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_missing_stamp_parts_are_newest(spark):
    df = spark.createDataFrame([
        (1, "k", D(2026, 10, 1), "09:00:00"),
        (2, "k", None, "01:00:00"),
        (3, "j", D(2026, 10, 1), "23:59:59"),
        (4, "j", D(2026, 10, 1), None),
        (5, "j", D(2026, 9, 1), None),
    ], "src_seq long, key string, UPDATE_DATE date, UPDATE_TIME string")
    assert rows(V.latest_per_key(df, ["key"]), "src_seq") == [(2,), (4,)]
    stamps = dict(rows(df.select("src_seq", version_stamp().alias("s")), "src_seq", "s"))
    assert stamps[2] == "NA 01:00:00" and stamps[4] == "2026-10-01 NA"


def test_latest_keeps_ties_and_null_key_is_a_group(spark):
    df = spark.createDataFrame([
        (1, None, D(2026, 10, 2), "08:00:00"),
        (2, None, D(2026, 10, 2), "08:00:00"),
        (3, None, D(2026, 10, 1), "08:00:00"),
        (4, "a", D(2026, 10, 1), "08:00:00"),
    ], "src_seq long, key string, UPDATE_DATE date, UPDATE_TIME string")
    assert rows(V.latest_per_key(df, ["key"]), "src_seq") == [(1,), (2,), (4,)]
    assert rows(V.first_per_key(df, ["key"], [F.col("src_seq").desc()]), "src_seq") == [(3,), (4,)]


def test_current_flights_filters_status_before_recency(spark, small_dir):
    base = spark.read.parquet(f"{small_dir}/flight_history.parquet").limit(0)
    template = {c: None for c in base.columns}

    def row(seq, status, day, time="10:00:00"):
        return {**template, "src_seq": seq, "FLIGHT_NO": "100", "FLIGHT_DATE": D(2026, 10, 5),
                "DEPARTING_CITY": "YUL", "ARRIVAL_CITY": "YYZ", "SCHED_DEPARTURE_TIME_RAW": "08:00:00",
                "SEGMENT_STATUS": status, "UPDATE_DATE": day, "UPDATE_TIME": time}

    df = spark.createDataFrame([row(1, "A", D(2026, 9, 1)), row(2, "A", D(2026, 9, 1)),
                                row(3, "C", D(2026, 9, 9)), row(4, "a", D(2026, 9, 9))], base.schema)
    out = R.current_flights(df)
    assert rows(out, "src_seq") == [(1,)]
    assert "SCHED_DEPARTURE_TIME" in out.columns and "SCHED_DEPARTURE_TIME_RAW" not in out.columns


def _legs(spark, small_dir, specs):
    base = spark.read.parquet(f"{small_dir}/flight_leg.parquet").limit(0)
    template = {c: None for c in base.columns}
    data = [{**template, "src_seq": seq, "PAIRING_NO": "0001", "PAIRING_DATE": D(2026, 10, 5),
             "PAIRING_POSITION": "CA", "DEPARTING_CITY": "YUL", "ARRIVAL_CITY": "YYZ",
             "SCHED_DEPARTURE_DATE": D(2026, 10, 5), "SCHED_DEPARTURE_TIME": time, "DEADHEAD": dh,
             "UPDATE_DATE": day, "UPDATE_TIME": "10:00:00"} for seq, dh, day, time in specs]
    return spark.createDataFrame(data, base.schema)


def test_operating_legs_newer_deadhead_removes_and_tie_keeps_operating(spark, small_dir):
    newer_deadhead = _legs(spark, small_dir, [(1, None, D(2026, 9, 1), "08:00:00"),
                                               (2, "D", D(2026, 9, 2), "08:10:00")])
    assert R.operating_legs(newer_deadhead).count() == 0
    tied = _legs(spark, small_dir, [(1, "D", D(2026, 9, 2), "08:00:00"), (2, None, D(2026, 9, 2), "08:00:00")])
    assert rows(R.operating_legs(tied), "src_seq", "DEADHEAD") == [(2, "C")]
    assert rows(R.operating_legs(tied, STRICT), "src_seq", "DEADHEAD") == [(2, None)]
    literal_c = _legs(spark, small_dir, [(5, "C", D(2026, 9, 2), "08:00:00")])
    assert R.operating_legs(literal_c, LOOSE).count() == 1 and R.operating_legs(literal_c, STRICT).count() == 0


def test_departure_hour_reads_only_well_formed_times(spark):
    df = spark.createDataFrame([("7:05:00",), ("07:05:00",), ("07:05",), ("",), ("24:00:00",), (None,),
                                ("23:59:59",), ("7:5:00",), ("08:00:00\n",)], "t string")
    got = [r[0] for r in df.select(hour_of_day("t")).collect()]
    assert got == [7, 7, None, None, None, None, 23, None, None]


def test_active_assignments_newer_inactive_removes_older_active(spark, small_dir):
    base = spark.read.parquet(f"{small_dir}/master_pairing.parquet").limit(0)
    template = {c: None for c in base.columns}

    def a(seq, crew, status, day, pos="CA", pairing="0001"):
        return {**template, "src_seq": seq, "CREW_ID": crew, "PAIRING_DATE": D(2026, 10, 5), "PAIRING_NO": pairing,
                "PAIRING_POSITION": pos, "PAIRING_STATUS": status, "UPDATE_DATE": day, "UPDATE_TIME": "10:00:00"}

    df = spark.createDataFrame([a(1, "500", "A", D(2026, 9, 1)), a(2, "500", "I", D(2026, 9, 2), pairing="0002"),
                                a(3, None, "A", D(2026, 9, 1)), a(4, None, "A", D(2026, 9, 1), pos="FO"),
                                a(5, "600", "A", D(2026, 9, 1)), a(6, "601", "A", D(2026, 9, 3))], base.schema)
    active = R.active_assignments(df)
    assert rows(active, "src_seq") == [(3,), (4,), (5,), (6,)]
    locked = R.seat_locked_assignments(active)
    assert rows(locked, "src_seq") == [(4,), (6,)]


def test_date_offset_crosses_months_years_and_leap_days(spark):
    df = spark.createDataFrame([(1, D(2026, 1, 2)), (2, D(2028, 2, 28)), (3, None), (4, D(2026, 12, 30))],
                               "src_seq long, d date")
    out = df.select("src_seq", date_offset("d", -3).alias("back"), date_offset("d", 2).alias("ahead"))
    assert rows(out, "src_seq", "back", "ahead") == [
        (1, D(2025, 12, 30), D(2026, 1, 4)),
        (2, D(2028, 2, 25), D(2028, 3, 1)),
        (3, None, None),
        (4, D(2026, 12, 27), D(2027, 1, 1)),
    ]


def test_exclusion_list_keeps_missing_and_lookalike_ids(spark):
    df = spark.createDataFrame([("7",), ("16",), (" 7",), ("07",), (None,), ("37",)], "CREW_ID string")
    assert sorted(r[0] or "" for r in df.where(not_in_list("CREW_ID", ["7", "37"])).collect()) == ["", " 7", "07", "16"]


def test_null_safe_join_and_suffixes(spark):
    x = spark.createDataFrame([(None, 1, "a"), ("k", 2, "b")], "key string, v int, only_x string")
    y = spark.createDataFrame([(None, 10, "c"), ("k", 20, "d"), ("k", 21, "e")], "key string, v int, only_y string")
    j = J.join_inner_many(x, y, ["key"])
    assert j.columns == ["key", "v_x", "only_x", "v_y", "only_y"]
    assert rows(j, "v_x", "v_y") == [(1, 10), (2, 20), (2, 21)]
    assert J.join_anti(x, y.where(F.col("key").isNull()), ["key"]).count() == 1
    left = J.join_left_lookup(x, y.where(F.col("key") == "k"), ["key"])
    assert rows(left, "v_x", "v_y") == [(1, None), (2, 20), (2, 21)]


def test_column_shaping_checks_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    with pytest.raises(ValueError):
        C.drop_columns(df, ["zz"])
    with pytest.raises(ValueError):
        C.rename_columns(df, {"a": "b"})
    with pytest.raises(ValueError):
        C.select_columns(df, ["a", "zz"])
    assert C.relocate_columns(df, ["c"], after="a").columns == ["a", "c", "b"]
    assert C.relocate_columns(df, ["a"], before="c").columns == ["b", "a", "c"]


def test_empty_columns_dropped_but_empty_table_keeps_all(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, None, None)], "a int, b string, c double")
    assert C.drop_all_null_columns(df).columns == ["a"]
    assert C.drop_all_null_columns(df, keep=["b"]).columns == ["a", "b"]
    assert C.drop_all_null_columns(df.limit(0)).columns == ["a", "b", "c"]
    profile = C.null_profile(df).first().asDict()
    assert profile == {"a": 0, "b": 2, "c": 2}


def test_group_ids_are_dense_across_partitions(spark):
    data = [(f"{i % 37:04d}", D(2026, 10, 1 + i % 5)) for i in range(400)] + [(None, None), ("0001", None)]
    df = spark.createDataFrame(data, "PAIRING_NO string, PAIRING_DATE date").repartition(7)
    got = [(r[0], r[1], r[2]) for r in V.group_id(df, ["PAIRING_NO", "PAIRING_DATE"]).collect()]

    def nulls_last(p):
        return (p[0] is None, p[0] or ""), (p[1] is None, p[1] or D(1, 1, 1))

    expected = sorted({(a, b) for a, b in data}, key=nulls_last)
    assert sorted(got, key=lambda t: t[2]) == [(a, b, i + 1) for i, (a, b) in enumerate(expected)]


def test_conditional_latest_keeps_shared_and_drops_others(spark):
    df = spark.createDataFrame([
        (1, "CA", D(2026, 9, 1)), (2, "CA", D(2026, 9, 2)), (3, "FA", D(2026, 9, 1)), (4, "FA", D(2026, 9, 2)),
        (5, None, D(2026, 9, 3)), (6, "ca", D(2026, 9, 3)),
    ], "src_seq long, PAIRING_POSITION string, UPDATE_DATE date")
    df = df.withColumn("UPDATE_TIME", F.lit("10:00:00")).withColumn("seat", F.lit("s"))
    pos = F.col("PAIRING_POSITION")
    out = V.conditional_latest(df, ["seat", "PAIRING_POSITION"], pos.isin("CA"), pos.isin("FA"))
    assert rows(out, "src_seq") == [(2,), (3,), (4,)]


def test_salted_reduction_equals_the_plain_window(spark, odd_dir):
    mp = spark.read.parquet(f"{odd_dir}/master_pairing.parquet")
    # A hot key: many open-seat rows (no crew ID) on one date, most tied on the newest stamp.
    hot = spark.range(3000).select(
        (F.col("id") + 10_000_000).alias("src_seq"), F.lit(None).cast("string").alias("CREW_ID"),
        F.lit(D(2026, 10, 9)).alias("PAIRING_DATE"), F.lit("0042").alias("PAIRING_NO"),
        F.lit("FA").alias("PAIRING_POSITION"), F.lit("A").alias("PAIRING_STATUS"), F.lit("FA").alias("CREW_INDICATOR"),
        F.lit("2026-10").alias("BID_PERIOD"), F.lit("u").alias("UPDATED_BY"),
        F.when(F.col("id") % 10 == 0, F.lit(D(2026, 9, 1))).otherwise(F.lit(D(2026, 9, 2))).alias("UPDATE_DATE"),
        F.lit("08:00:00").alias("UPDATE_TIME"))
    data = mp.unionByName(hot)
    keys = ["CREW_ID", "PAIRING_DATE"]
    plain = V.latest_per_key(data, keys)
    salted = V.latest_per_key(data, keys, salt_buckets=8)
    assert salted.columns == plain.columns
    assert sorted(tuple(r) for r in salted.collect()) == sorted(tuple(r) for r in plain.collect())
    active = R.active_assignments(data, LOOSE.with_(open_seat_buckets=8))
    assert active.count() == R.active_assignments(data).count()


def test_cached_scan_is_served_once_per_name(spark, small_dir, odd_dir):
    from crewline.jobs.operators import scan_cached

    first = scan_cached(spark, small_dir, name="cached_assignments_test")
    assert spark.catalog.isCached("cached_assignments_test")
    again = scan_cached(spark, small_dir, name="cached_assignments_test")
    assert again.count() == first.count()
    other = scan_cached(spark, odd_dir)
    assert other.count() == spark.read.parquet(f"{odd_dir}/master_pairing.parquet").count()


def test_previous_row_spans_partitions_of_a_hot_group(spark):
    # One hot key holds most rows; null keys form their own group; one group has a single row.
    data = [("hot", i % 7, i) for i in range(300)] + [(None, 2, 1000), (None, 1, 1001), ("solo", 5, 2000)]
    data += [("cold", 3, 3000 + i) for i in range(5)]
    df = spark.createDataFrame(data, "k string, v int, id long")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = df.repartitionByRange(F.col("k").asc_nulls_last(), "v", "id").where(F.col("k") == "hot")
        assert spread.select(F.spark_partition_id()).distinct().count() > 2
        out = Q.with_previous(df, ["k"], [F.col("v").asc(), F.col("id").asc()], ["id", "v"])
        got = {r["id"]: (r["prev_exists"], r["prev_id"], r["prev_v"]) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = {}
    for key in {k for k, _, _ in data}:
        members = sorted((v, i) for k, v, i in data if k == key)
        for n, (v, i) in enumerate(members):
            expected[i] = (True, members[n - 1][1], members[n - 1][0]) if n else (False, None, None)
    assert got == expected


def test_global_row_numbers_are_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("x"))
    out = Q.global_row_numbers(df, [F.col("x").asc()], "n").collect()
    assert sorted((r["n"], r["x"]) for r in out) == [(i + 1, i) for i in range(500)]


def test_short_connections_and_continuity_breaks(spark):
    cols = ("PAIRING_NO string, PAIRING_DATE date, CREW_ID string, FLIGHT_NO string, DEPARTING_CITY string, "
            "ARRIVAL_CITY string, SCHED_DEPARTURE_DATE date, SCHED_DEPARTURE_TIME string, "
            "SCHED_ARRIVAL_DATE date, SCHED_ARRIVAL_TIME string")
    p, day, nxt = "P1", D(2026, 11, 1), D(2026, 11, 2)
    legs = [
        (p, day, "c1", "100", "AAA", "BBB", day, "08:00:00", day, "09:00:00"),
        (p, day, "c1", "100", "AAA", "BBB", day, "08:00:00", day, "09:00:00"),  # repeated row
        (p, day, "c1", "101", "BBB", "CCC", day, "09:20:00", day, "23:50:00"),  # 20 min sit: short
        (p, day, "c1", "102", "CCC", "DDD", nxt, "00:05:00", nxt, "01:00:00"),  # over midnight: 15 min
        (p, day, "c1", "103", "DDD", "EEE", nxt, "00:30:00", nxt, "02:00:00"),  # overlap: -30 min
        (p, day, "c1", "104", "XXX", "YYY", nxt, "05:00:00", nxt, "06:00:00"),  # city change: a break
        (p, day, "c1", "105", "YYY", "ZZZ", nxt, "6:10:00", nxt, "07:00:00"),   # hour of one digit: 10 min
        (p, day, "c1", "106", "ZZZ", "AAA", nxt, "09:00:00", nxt, "10:00:00"),  # long sit
        (p, day, None, "200", "AAA", "BBB", day, "08:00:00", day, "09:00:00"),  # no crew ID
        (p, day, None, "201", "BBB", "CCC", day, "09:05:00", day, "10:00:00"),
        (p, day, "c2", "300", "AAA", None, day, "08:00:00", day, "09:00:00"),   # missing arrival city
        (p, day, "c2", "301", "BBB", "CCC", day, "09:05:00", day, "10:00:00"),
    ]
    roster = spark.createDataFrame(legs, cols)
    short = A.short_connections(roster, 30)
    assert rows(short, "FLIGHT_NO", "connection_city", "connection_minutes") == [
        ("101", "BBB", 20.0), ("102", "CCC", 15.0), ("103", "DDD", -30.0), ("105", "YYY", 10.0)]
    breaks = A.pairing_continuity_breaks(roster)
    assert rows(breaks, "CREW_ID", "previous_flight_no", "FLIGHT_NO") == [
        ("c1", "103", "104"), ("c2", "300", "301")]


def test_duty_streaks_split_on_gaps_and_people(spark):
    cols = "CREW_ID string, SCHED_DEPARTURE_DATE date, FLIGHT_NO string"
    legs = [("a", D(2026, 12, 30), "1"), ("a", D(2026, 12, 30), "2"), ("a", D(2026, 12, 31), "3"),
            ("a", D(2027, 1, 1), "4"), ("a", D(2027, 1, 3), "5"), ("b", D(2027, 1, 2), "6"),
            ("b", D(2027, 1, 3), "7"), (None, D(2027, 1, 1), "8"), ("c", None, "9")]
    out = A.duty_streaks(spark.createDataFrame(legs, cols))
    assert rows(out, "CREW_ID", "first_day", "last_day", "days") == [
        ("a", D(2026, 12, 30), D(2027, 1, 1), 3), ("a", D(2027, 1, 3), D(2027, 1, 3), 1),
        ("b", D(2027, 1, 2), D(2027, 1, 3), 2)]
    assert rows(A.duty_streaks(spark.createDataFrame(legs, cols), 2), "CREW_ID", "days") == [("a", 3), ("b", 2)]
