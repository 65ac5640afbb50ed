import random
import re

import xxhash

from postflow.llm.simhash import fingerprint, linked, near_duplicates, without_near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [(k, prints[i], min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None),
                               default=None)) for i, (k, _) in enumerate(rows)]


def made_rows():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeé", k=4)) for _ in range(300)]
    rows = [(9000, None), (8000, ""), (7000, " \n\t"), (6000, "One"), (6001, "one  "), (6002, "a b c"), (None, "one")]
    for i in range(12):
        words = draw.choices(vocabulary, k=300)
        rows.append((100 * i, " ".join(words)))
        for j in range(1, 9):  # a family of near copies
            words[draw.randrange(300)] = draw.choice(vocabulary)
            rows.append((100 * i + j, " ".join(words).upper() if j == 4 else "\n".join(words)))
    return rows + [rows[8], (12345, rows[8][1])]


def test_fingerprints(spark):
    for _, text in made_rows()[:20]:
        assert fingerprint(text) % 2 ** 64 == plain_fingerprint(text)
    long = "word " * 200_000 + "end"
    assert fingerprint(long) % 2 ** 64 == xxhash.xxh64_intdigest("word word word", 42)


def test_components_equal_brute_force(spark):
    rows = made_rows()
    out = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    def order(row):
        return tuple(-1 if x is None else x for x in row)

    assert sorted(((r.doc_id, r.bits % 2 ** 64, r.component_id) for r in out), key=order) == sorted(
        plain_components(rows), key=order)


def test_links_within_a_large_family_are_all_found(spark):
    """Fingerprints a few bits around one centre, and chains that leave it, against a comparison of all pairs."""
    draw = random.Random(3)
    centre = draw.getrandbits(64)
    prints = {centre} | {centre ^ sum(1 << b for b in draw.sample(range(64), draw.choice([2, 4, 5, 7]))) for _ in range(500)}
    for _ in range(20):
        link = draw.getrandbits(64)
        for _ in range(6):
            link ^= sum(1 << b for b in draw.sample(range(64), 3))
            prints.add(link)
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    root = {p: p for p in signed}
    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) % 2 ** 64).bit_count() <= 3 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {p: low if r == high else r for p, r in root.items()}
    df = spark.createDataFrame([(p, draw.randrange(1, 4)) for p in signed], "bits bigint, n bigint")
    assert {r.node: r.root for r in linked(df).collect()} == {p: r for p, r in root.items() if p != r}


def test_one_row_of_each_component_stays(spark):
    rows = made_rows()
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, bits int")
    out = without_near_duplicates(df)
    assert out.columns == df.columns
    assert sorted(r.doc_id for r in out.collect()) == sorted({c for _, _, c in plain_components(rows)})
    assert without_near_duplicates(df.limit(0)).count() == 0
