import random

import pytest

from postflow.llm.mixing import mixed, source_targets, with_copies


def plain_targets(sizes, weights, share, most):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = {s: (total - sum(full.values())) * weight[s] / sum(weight[t] for t in order if t not in full)
                for s in order if s not in full}
        over = {s: most * sizes[s] for s, t in rest.items() if t > most * sizes[s]}
        if not over:
            return full | rest
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "B": 5000, "é": 300, None: 70, "": 4}, {"x": 0, "y": 9}, {None: 0}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(df, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx(plain_targets(sizes, (3, 1, 2), 1.5, 2.0))


def documents(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["big"] * 5 + ["mid", "null", None]), int(draw.lognormvariate(5, 1)), "own") for i in range(6000)]
    return spark.createDataFrame(rows + [(None, "mid", None, "own")] * 3, "doc_id bigint, source string, size bigint, target string")


def test_words_taken_come_near_the_targets(spark):
    out = with_copies(documents(spark), (3, 1, 2), 1.5, 2.0)
    rows = out.collect()
    assert len(rows) == 6003 and all(0 <= r.copies <= 2 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] or 0 for r in own)
        assert sum(r.copies * (r["size"] or 0) for r in own) == pytest.approx(own[0].target, rel=0.01)
    again = with_copies(documents(spark).repartition(7), (3, 1, 2), 1.5, 2.0).collect()
    assert sorted((r.doc_id or -1, r.copies) for r in rows) == sorted((r.doc_id or -1, r.copies) for r in again)


def test_mix_repeats_rows_with_all_their_columns(spark):
    docs = documents(spark)
    out = mixed(docs, (3, 1, 2), 1.5, 2.0)
    assert out.columns == docs.columns and out.where("target = 'own'").count() == out.count()
    assert out.count() == with_copies(docs, (3, 1, 2), 1.5, 2.0).selectExpr("sum(copies)").first()[0]
    assert mixed(docs.limit(0), (3, 1, 2), 1.5, 2.0).count() == 0
