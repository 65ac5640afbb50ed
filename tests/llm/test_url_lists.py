import datetime as dt

from postflow.llm.url_lists import host, judge, validity


def day(n):
    return dt.datetime(2024, 1, n)


CHANGES = [
    ("block", "Bad.example", "add", day(5)), ("block", "bad.example", "add", day(6)),
    ("block", "bad.example", "remove", day(10)), ("block", "bad.example", "add", day(20)),
    ("allow", "good.bad.example", "add", day(1)), ("block", "good.bad.example", "add", day(1)),
    ("block", None, "add", day(1)), ("block", "x.example", "remove", day(3)), ("block", "x.example", "keep", day(3))]


def changes(spark):
    return spark.createDataFrame(CHANGES, "list string, host string, action string, changed_at timestamp")


def test_intervals(spark):
    got = {(r.host, r.list, r.valid_from, r.valid_to) for r in validity(changes(spark)).collect()}
    assert got == {("bad.example", "block", day(5), day(10)), ("bad.example", "block", day(20), None),
                   ("good.bad.example", "allow", day(1), None), ("good.bad.example", "block", day(1), None)}


def test_each_capture_is_judged_by_its_own_day(spark):
    cases = [("http://bad.example/a", 4, True), ("http://bad.example/a", 5, False), ("http://u:p@BAD.example.:80/a", 9, False),
             ("http://bad.example", 10, True), ("http://www.bad.example?x", 21, False), ("http://good.bad.example/", 21, True),
             ("http://notbad.example/", 21, True), (None, 21, True), ("no address", 21, True), ("http://bad.example", None, True)]
    rows = [(i, u, d and day(d), "extra") for i, (u, d, _) in enumerate(cases)] * 2
    df = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, list string")
    out = judge(df, changes(spark)).collect()
    assert sorted((r.page_id, r.kept) for r in out) == sorted((i, c[2]) for i, c in enumerate(cases) for _ in range(2))
    assert all(r.kept for r in judge(df, changes(spark).limit(0)).collect())
    assert judge(df.limit(0), changes(spark)).count() == 0


def test_host(spark):
    df = spark.createDataFrame([("https://A.b.org:8/x@y",), ("http://",), ("mailto:a@b.org",)], "u string")
    assert [r[0] for r in df.select(host("u")).collect()] == ["a.b.org", None, None]
