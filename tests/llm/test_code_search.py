import random

from postflow.llm.code_search import nearest_codes, sign_code


def brute(queries, rows, k):
    out = set()
    for q, a in set(queries):
        if q is None or a is None:
            continue
        near = sorted({(((a ^ b) & (2 ** 64 - 1)).bit_count(), i) for i, b in set(rows) if i is not None and b is not None})
        out |= {(q, i, d, n + 1) for n, (d, i) in enumerate(near[:k])}
    return out


def test_equals_brute_force_with_ties_copies_and_nulls(spark):
    draw = random.Random(1)
    codes = [draw.getrandbits(64) - 2 ** 63 for _ in range(120)]
    near = [c ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for c in codes[:40]]
    near = [c - 2 ** 64 if c >= 2 ** 63 else c for c in near]
    rows = list(enumerate(codes + near + [codes[0]] * 9)) + [(3, codes[3]), (None, 5), (400, None)]
    df = spark.createDataFrame(rows, "id bigint, code bigint")
    asked = df.where("id % 20 = 0 OR id IS NULL")
    got = {tuple(r) for r in nearest_codes(asked, df, 4).collect()}
    assert got == brute([r for r in rows if r[0] is None or r[0] % 20 == 0], rows, 4)


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(1, 0), (2, -1)], "id bigint, code bigint")
    assert {tuple(r) for r in nearest_codes(df.where("id = 1"), df, 5).collect()} == {(1, 1, 0, 1), (1, 2, 64, 2)}
    assert nearest_codes(df, df.limit(0), 5).count() == 0


def test_sign_code(spark):
    df = spark.createDataFrame([([1.0, -1.0, 0.0, 2.0],), (None,), ([-1.0] * 63 + [1.0],), ([],)], "v array<float>")
    assert [r[0] for r in df.select(sign_code("v")).collect()] == [9, None, -2 ** 63, 0]
