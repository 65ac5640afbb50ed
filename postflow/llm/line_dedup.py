"""Fuzzy line de-duplication by MinHash.

Lines that say nearly the same, in one text or in many, form a component of which one
line stays. Equal lines are found by a hash of the line. For different lines, the
character shingles that start at each word are hashed and sorted. The range of
hashes is cut into bands, and each band's signature is the run of least hashes
that begins in it, from the last on to the first again. Lines that agree in a band may
be similar; whether they are is decided by the exact Jaccard similarity of the shingles
that start at every character. Distributed union-find joins what is similar enough.

Lines that share a band's signature are first compared with the most typical of them, so a
large group of near copies costs one comparison a line. Where a band then still holds
lines of different components, its lines are compared across components. Each line has a
short parity sketch of its shingles, from which two lines have a least number of different
shingles. This rules out nearly all pairs that are not similar, and no similar one, so
only few lines are compared by their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import discard, few, stored
from postflow.llm.components import connected

SHINGLE_CHARS = 8
#: At a similarity of 0.8, all of 10 bands of 3 hashes miss a pair with probability 0.001.
BANDS, ROWS = 10, 3
SIMILARITY = 0.8
#: Shorter lines recur in honest texts and prove no copying.
MIN_WORDS = 5
#: Bigints in a line's sketch. With 1,024 bits, lines of some hundred characters are told apart well.
SKETCH = 16

#: From U+0E00 on lie the scripts without spaces; each character there counts as a word.
_WORD = r"(?>[\x21-\u0DFF]++|\S)"
_AT_WORDS = rf"(?=(\S.{{0,{SHINGLE_CHARS - 1}}})){_WORD}"
_AT_CHARACTERS = rf"(?s)(?=(.{{1,{SHINGLE_CHARS}}}))."


def _shingles(line: Column, pattern: str) -> Column:
    """The shingles that ``pattern`` finds in a line."""
    return F.regexp_extract_all(line, F.lit(pattern), F.lit(1))


def _band_keys(lines: DataFrame) -> DataFrame:
    """``lines`` without their text, and as ``keys`` the signatures of the bands, null for a band that holds no hash."""
    place = [c for c in lines.columns if c != "line"]
    # A shingle counts once, or all lines that repeat a common word would share a run of one hash.
    lines = lines.select(*place, F.sort_array(F.array_distinct(F.transform(
        _shingles(F.col("line"), _AT_WORDS), lambda s: F.xxhash64(s)))).alias("sorted"))
    # The bands' lower ends are sorted in among the hashes, so their places tell where each band begins.
    ends = [-(1 << 63) + (i << 64) // BANDS for i in range(BANDS)]
    lines = lines.withColumn("marked", F.sort_array(F.concat("sorted", F.array(*map(F.lit, ends)))))
    begins = [(F.array_position("marked", F.lit(end)) - (i + 1)).cast("int").alias(f"b{i}") for i, end in enumerate(ends)]
    lines = lines.select(*place, "sorted", F.size("sorted").alias(f"b{BANDS}"), *begins)

    def signature(i: int) -> Column:
        run = [F.get("sorted", (F.col(f"b{i}") + j) % F.col(f"b{BANDS}")) for j in range(ROWS)]
        return F.when(F.col(f"b{i}") < F.col(f"b{i + 1}"), F.xxhash64(F.lit(i), *run))

    return lines.select(*place, F.array(*map(signature, range(BANDS))).alias("keys"))


def _lines(texts: DataFrame, min_words: int) -> DataFrame:
    """``row_key, doc, at, line, hash`` of every line that takes part, in lower case."""
    lines = texts.select("row_key", "doc", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    if min_words:
        lines = lines.where(F.col("line").rlike(rf"^(?:\s*+{_WORD}){{{min_words}}}"))
    return lines.withColumn("line", F.lower("line")).withColumn("hash", F.xxhash64("line"))


def _wanted(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    """The ``lines`` (``hash, line``) whose hash is among ``hashes``."""
    hashes = stored(hashes)
    return lines.select("hash", "line").join(few(hashes), "hash", "left_semi")


def _sets(lines: DataFrame) -> DataFrame:
    """``hash, set, size``: the distinct shingles at every character of each line.

    Shingles are held as 32-bit hashes. Two of the some hundred shingles of a pair of lines share one
    by chance once in tens of thousands of pairs, and then count as one shingle.
    """
    hashes = F.transform(_shingles(F.col("line"), _AT_CHARACTERS), lambda s: F.hash(s))
    return lines.select("hash", F.array_distinct(hashes).alias("set")).withColumn("size", F.size("set"))


def _enough(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Whether sets of these sizes are similar enough with so many shared elements."""
    return shared * (1 + SIMILARITY) >= SIMILARITY * (size_a + size_b) - 1e-6


def _sketches(sets: DataFrame) -> DataFrame:
    """``hash, size, bits0, bits1, ...``: for every bit, whether an odd number of the line's shingles falls on it."""
    each = sets.select("hash", "size", F.explode("set").alias("shingle"))
    bit = F.expr(f"shiftleft(1L, shingle DIV {SKETCH} & 63)")
    part = F.pmod("shingle", F.lit(SKETCH))
    return each.groupBy("hash", "size").agg(
        *[F.bit_xor(F.when(part == i, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"bits{i}") for i in range(SKETCH)])


def _may_be_similar(a: str, b: str) -> Column:
    """Whether the sketches of lines ``a`` and ``b`` allow that they are similar; true for all that are.

    Every bit that differs takes a shingle that only one of them has.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    differ = sum((F.bit_count(F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}"))) for i in range(SKETCH)), F.lit(0))
    return _enough(F.least(size_a, size_b), size_a, size_b) & _enough((size_a + size_b - differ) / 2, size_a, size_b)


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored ``pairs`` (``a < b``, hashes of ``lines``) whose shingles are similar enough.

    A set takes several times the room of its line, so only those of the lines in ``pairs`` are held, and no longer than this takes.
    """
    sets = stored(_sets(_wanted(lines, pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct())))
    pairs = few(pairs)
    one, other = (pairs.join(sets.select("hash", "set", "size").toDF(x, f"set_{x}", f"size_{x}"), x) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    found = stored(one.join(other, ["a", "b"]).where(_enough(shared, F.col("size_a"), F.col("size_b"))).select("a", "b"))
    discard(sets)
    return found


def _pairs(found: DataFrame, a: str, b: str) -> DataFrame:
    """The hashes of lines ``a`` and ``b``, each pair once and the smaller first."""
    ends = F.col(f"{a}.hash"), F.col(f"{b}.hash")
    return stored(found.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct())


def _roots(lines: DataFrame, signatures: DataFrame) -> DataFrame:
    """``node, root`` of the lines that are similar to a smaller one, directly or through others.

    The stored ``signatures`` are deleted as soon as they have been read.
    """
    bands = signatures.select("hash", F.explode("keys").alias("band")).where("band IS NOT NULL")
    groups = bands.groupBy("band").agg(F.min("hash").alias("least"), F.max("hash").alias("last")).where("least != last")
    shared = stored(groups.select("band"))
    met = stored(bands.join(few(shared, 1), "band").distinct())
    discard(signatures)
    # The more lines a line meets in all its bands, the more typical it is of them.
    meets = met.join(met.groupBy("band").agg(F.count(F.lit(1)).alias("n")), "band").groupBy("hash").agg(
        F.sum("n").alias("meets"), F.collect_list("band").alias("bands"))
    lines = stored(_wanted(lines, met.select("hash").distinct()).dropDuplicates(["hash"]), "zstd")
    one = F.struct("meets", "hash", "size", *[f"bits{i}" for i in range(SKETCH)]).alias("one")
    known = stored(_sketches(_sets(lines)).join(meets, "hash").select(one, "bands"))

    members = known.select("one", "bands", F.explode("bands").alias("band"))
    centres = stored(members.groupBy("band").agg(F.max("one").alias("centre")))
    near = members.join(few(centres, SKETCH + 4), "band").where(
        (F.col("one.hash") != F.col("centre.hash")) & _may_be_similar("one", "centre"))
    tried = _pairs(near, "one", "centre")
    links = _similar(tried, lines)
    roots = connected(links)

    # A band's centre has been compared with all others, so only these are left to compare.
    members = members.withColumn("node", F.col("one.hash")).join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    mixed = members.groupBy("band").agg(
        F.min("root").alias("low"), F.max("root").alias("high"),
        F.max(F.struct("one.meets", "node", "root"))["root"].alias("top")).where("low != high")
    tops = stored(mixed.select("band", "top"))
    rest = stored(members.join(few(tops), "band").select("band", "top", "one", "bands", "root"))
    # Lines of the centre's component, mostly the largest, have no need to look for each other.
    x = rest.where("root != top").select("band", "one", "bands", "root", "top").toDF("band", "x", "x_bands", "x_root", "top")
    y = rest.select("band", "one", "bands", "root").toDF("band", "y", "y_bands", "y_root")
    apart = (F.col("x_root") != F.col("y_root")) & ((F.col("y_root") == F.col("top")) | (F.col("x.hash") < F.col("y.hash")))
    # Lines that share several bands are compared in one of them.
    first = F.array_min(F.array_intersect("x_bands", "y_bands")) == F.col("band")
    pairs = _pairs(x.join(y, "band").where(apart & _may_be_similar("x", "y") & first), "x", "y")
    more = _similar(pairs, lines)
    joined = connected(links.unionByName(more))
    discard(shared, met, lines, known, centres, tried, links, roots, tops, rest, pairs, more)
    return joined


def without_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``df`` with one line left of every group of near-equal lines, and ``n_removed_lines`` added.

    The line stays that comes first in the row with the smallest key. Lines of fewer
    than ``min_words`` words always stay, and the order of lines never changes. Blank
    lines stay unless ``min_words`` is 0. A text may lose all its lines and is then empty; null stays null. Rows
    that agree in key and text are treated alike, and null keys come last.
    """
    rows = df.select(F.struct("*").alias("row"), F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64(F.col("doc").cast("string"), "text"))
    texts = rows.select("row_key", "doc", "text")

    hashed = _lines(texts, min_words)
    signatures = stored(_band_keys(hashed))
    places = stored(signatures.drop("keys"))
    roots = _roots(hashed, signatures)
    owners = stored(places.groupBy("hash").agg(F.min("doc").alias("owner"), F.count(F.lit(1)).alias("n")))
    # Lines that occur once and resemble no other are never looked at again.
    named = owners.join(
        roots.select(F.col("node").alias("hash"), "root"), "hash", "left").withColumn("root", F.coalesce("root", "hash"))
    groups = named.groupBy("root").agg(F.min("owner").alias("owner"), F.sum("n").alias("n")).where("n > 1").drop("n")
    shared = named.select("hash", "root").join(groups, "root")

    found = places.join(shared, "hash")
    by_group = found.groupBy("row_key", "root").agg(
        F.collect_set("at").alias("ats"), F.first(F.col("doc").eqNullSafe(F.col("owner"))).alias("owns"))
    drop = F.when(F.col("owns"), F.array_except("ats", F.array(F.array_min("ats")))).otherwise(F.col("ats"))
    dropped = stored(by_group.groupBy("row_key").agg(F.flatten(F.collect_list(drop)).alias("drop")))
    discard(places, roots)

    gone = F.map_from_arrays(F.col("drop"), F.col("drop"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.map_contains_key(gone, i)), "\n")
    changed = F.when(F.size("drop") > 0, left).otherwise(F.col("text"))
    return rows.join(dropped, "row_key", "left").select(
        *[changed.alias(c) if c == text else F.col(f"row.`{c}`") for c in df.columns if c.lower() != "n_removed_lines"],
        F.coalesce(F.size("drop"), F.lit(0)).alias("n_removed_lines"))
