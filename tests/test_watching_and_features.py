"""Jobs without reference SQL against plain Python: hashed vectors, tag communities, callers' functions, the preview."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from postflow.functions import text as tx
from postflow.operators.features import bucket_of
from postflow.plans import graphs, models, watch
from postflow.plans.common import current


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hashed_vectors_count_and_weigh_terms(spark, folder):
    d, n_buckets = data_dir(folder), 50
    terms = F.transform(tx.letter_tokens(tx.clean_standard("text")), lambda t: bucket_of(t, n_buckets))
    posts = {r.id: Counter(r.b) for r in current(spark, d).where("text IS NOT NULL").select("id", terms.alias("b")).collect()}
    held_by = Counter(b for counts in posts.values() for b in counts)
    got = {r.id: r for r in models.hashed_tf_vectors(spark, d, n_buckets).collect()}
    assert set(got) == {i for i, counts in posts.items() if counts}
    for i, r in got.items():
        assert r.indices == sorted(posts[i]) and r.tf == [posts[i][b] for b in r.indices]
        assert r.tfidf == pytest.approx([posts[i][b] * math.log((len(posts) + 1) / (held_by[b] + 1)) for b in r.indices])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tags_used_together_form_communities(spark, folder):
    d = data_dir(folder)
    root = {}

    def find(tag):
        while root.setdefault(tag, tag) != tag:
            tag = root[tag]
        return tag

    for r in current(spark, d).select(tx.hashtags("text").alias("tags")).dropna().collect():
        for tag in r.tags:
            low, high = sorted((find(r.tags[0]), find(tag)))
            root[high] = low
    groups = defaultdict(set)
    for tag in list(root):
        groups[find(tag)].add(tag)
    want = {(tag, least, len(tags)) for least, tags in groups.items() for tag in tags}
    assert {tuple(r) for r in graphs.hashtag_communities(spark, d).collect()} == want


def test_callers_function_never_sees_null(spark):
    d = data_dir("odd")
    texts = {r.id: r.text for r in current(spark, d).select("id", "text").collect()}
    got = {r.id: r.n_words for r in watch.user_function_apply(spark, d).collect()}
    assert None in texts.values() and got == {i: None if t is None else len(t.split()) for i, t in texts.items()}
