"""Time parsing, geo distance and record formats."""

import datetime as dt

from pyspark.sql import functions as F

from postflow.functions import records, times
from postflow.functions.geo import first_vertex, haversine_km


def test_platform_time(spark):
    rows = [("Fri Jun 24 17:40:36 +0000 2022",), ("Fri Jun 24 17:40:36 +0200 2022",), ("junk",),
            ("2024-03-04T10:00:00.000Z",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(times.parse_platform_time("t")).collect()]
    assert got == [dt.datetime(2022, 6, 24, 17, 40, 36), dt.datetime(2022, 6, 24, 15, 40, 36), None, None, None]


def test_loose_stamp_and_shift(spark):
    df = spark.createDataFrame([("2022-6-4 7:05:09",), ("2024-13-01 00:00:00",)], "t string")
    r = df.select(times.print_second(times.parse_loose_stamp("t")).alias("s"),
                  times.shift_hours(times.parse_loose_stamp("t"), -1).alias("u")).collect()
    assert r[0].s == "2022-06-04 07:05:09" and r[0].u == dt.datetime(2022, 6, 4, 6, 5, 9)
    assert r[1].s is None and r[1].u is None


def test_first_vertex_never_fails(spark):
    ddl = "place struct<bounding_box:struct<coordinates:array<array<array<double>>>>>"
    rows = [({"bounding_box": {"coordinates": [[[2.35, 48.86], [2.36, 48.86]]]}},),
            ({"bounding_box": {"coordinates": []}},), ({"bounding_box": {"coordinates": [[]]}},),
            ({"bounding_box": None},), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, ddl).select(first_vertex(F.col("place"))).collect()]
    assert got == [[2.35, 48.86], None, None, None, None]


def test_haversine(spark):
    d = spark.range(1).select(haversine_km(F.lit(48.864716), F.lit(2.349014), F.lit(45.764), F.lit(4.8357))).first()[0]
    assert abs(d - 391.5) < 1.0


def test_delimited_round_trip_keeps_everything(spark):
    # Made-up field values exercising separators, quotes, breaks, spaces and NULL.
    rows = [("a;b", 'say "hi"', "line1\nline2", "  pad  ", "", None)]
    ddl = "a string, b string, c string, d string, e string, f string"
    df = spark.createDataFrame(rows, ddl)
    line = records.encode_delimited(*[F.col(c) for c in "abcdef"])
    back = df.select(records.decode_delimited(line, ddl).alias("r")).select("r.*").first()
    assert tuple(back) == rows[0]


def test_terminated_record(spark):
    df = spark.createDataFrame([("x", None, 3)], "a string, b string, c bigint")
    assert df.select(records.terminated_record(F.col("a"), F.col("b"), F.col("c"))).first()[0] == "x;None;3;"


def test_json_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a bigint, b string")
    assert df.select(records.to_json_keep_nulls(F.struct("a", "b"))).first()[0] == '{"a":1,"b":null}'
