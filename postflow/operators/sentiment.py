"""Lexicon sentiment: polarity, subjectivity and a three-way label.

Scoring follows the averaging approach of De Smedt and Daelemans ("Pattern
for Python", JMLR 13, 2012) over a replaceable lexicon table with columns
``word, kind, polarity, subjectivity, factor``:

1. tokens are the lower-cased letter runs of the standard-cleaned text;
2. a token equal to a ``term`` word is a hit;
3. an ``intensifier`` directly before a hit multiplies both its scores;
4. a ``negator`` directly before the hit, or before its intensifier,
   multiplies its polarity by -0.5;
5. each hit is clamped (polarity to [-1, 1], subjectivity to [0, 1]) and the
   hits are averaged; no hits gives 0.0 and 0.0, NULL text gives NULL.

Sums are exact decimals, so the label's "exactly zero" test is exact.

Two plans compute the same scores. A small lexicon (the usual case) becomes a
literal map inside one projection: no shuffle and no state. With a lexicon beyond
``MAP_LEXICON_LIMIT`` words, a join first gives each row a map of its own words.
Streams score inside their micro-batches, where both plans work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import clean_standard, letter_tokens

# Largest lexicon that is inlined as a literal map (Spark looks map keys up
# linearly, so very large word lists go through the join plan).
MAP_LEXICON_LIMIT = 5000

HIT_DECIMAL = "decimal(16,6)"
SUM_DECIMAL = "decimal(28,6)"


def _sql_str(s: str | None) -> str:
    if s is None:
        return "CAST(NULL AS STRING)"
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_dec(v) -> str:
    return "CAST(NULL AS DECIMAL(4,2))" if v is None else f"CAST('{v}' AS DECIMAL(4,2))"


def lexicon_size(lexicon: DataFrame) -> int:
    return lexicon.count()


def lexicon_map(lexicon: DataFrame) -> Column:
    """The lexicon as a literal ``map<word, struct<kind, polarity, subjectivity, factor>>``.

    Only for lexicons of at most ``MAP_LEXICON_LIMIT`` words; callers check
    the size first (see :func:`score_text`).
    """
    return F.expr(lexicon_map_sql(lexicon))


EMPTY_MAP_SQL = ("CAST(map() AS map<string,struct<kind:string,polarity:decimal(4,2),"
                 "subjectivity:decimal(4,2),factor:decimal(4,2)>>)")


def lexicon_map_sql(lexicon: DataFrame) -> str:
    """SQL text of :func:`lexicon_map` (for SQL statements such as model stages)."""
    rows = (lexicon.select("word", "kind", "polarity", "subjectivity", "factor")
            .where(F.col("word").isNotNull()).limit(MAP_LEXICON_LIMIT + 1).collect())
    if len(rows) > MAP_LEXICON_LIMIT:
        raise ValueError("lexicon too large to inline; use the join plan")
    seen: dict[str, object] = {}
    for r in rows:
        seen.setdefault(r["word"], r)
    if not seen:
        return EMPTY_MAP_SQL
    keys = ", ".join(_sql_str(w) for w in seen)
    vals = ", ".join(
        f"named_struct('kind', {_sql_str(r['kind'])}, 'polarity', {_sql_dec(r['polarity'])}, "
        f"'subjectivity', {_sql_dec(r['subjectivity'])}, 'factor', {_sql_dec(r['factor'])})"
        for r in seen.values())
    return f"map_from_arrays(array({keys}), array({vals}))"


def _shifted_sql(arr: str, n: int) -> str:
    """SQL for ``arr`` moved ``n`` places right: ``n`` NULLs first, same length."""
    nulls = ", ".join(["NULL"] * n)
    return f"slice(concat(array({nulls}), {arr}), 1, size({arr}))"


def context_sql(entries_sql: str, tokens_sql: str | None = None) -> str:
    """SQL for each lexicon entry with the two entries before it.

    The result is ``array<struct<k, p1, p2[, t]>>``: the entry, its first and
    second predecessor and (with ``tokens_sql``) the token itself. It is built
    by zipping shifted copies, so a lambda over it reads only its own element.
    Indexing the whole array from inside a lambda instead would let the
    optimizer inline the array's expression into the lambda (for example when
    it pushes a filter down), which makes the cost quadratic in the text.
    """
    z = f"zip_with({entries_sql}, {_shifted_sql(entries_sql, 1)}, (k, p1) -> named_struct('k', k, 'p1', p1))"
    z = (f"zip_with({z}, {_shifted_sql(entries_sql, 2)}, "
         f"(c, p2) -> named_struct('k', c.k, 'p1', c.p1, 'p2', p2))")
    if tokens_sql is not None:
        z = (f"zip_with({z}, {tokens_sql}, "
             f"(c, t) -> named_struct('k', c.k, 'p1', c.p1, 'p2', c.p2, 't', t))")
    return z


def _intensified(c: str) -> str:
    return f"coalesce({c}.p1.kind = 'intensifier', false)"


def _negated(c: str) -> str:
    return (f"(coalesce({c}.p1.kind = 'negator', false) OR "
            f"({_intensified(c)} AND coalesce({c}.p2.kind = 'negator', false)))")


def marked_hits_sql(tokens_sql: str, entries_sql: str) -> str:
    """SQL for the lexicon terms of a token array, each marked by its context:
    ``!`` when negated, ``+`` when intensified (e.g. ``!+good``).

    ``entries_sql`` names the lexicon entries aligned with the tokens.
    """
    mark = (f"concat(CASE WHEN {_negated('c')} THEN '!' ELSE '' END, "
            f"CASE WHEN {_intensified('c')} THEN '+' ELSE '' END, c.t)")
    return (f"filter(transform({context_sql(entries_sql, tokens_sql)}, "
            f"c -> CASE WHEN c.k.kind = 'term' THEN {mark} END), x -> x IS NOT NULL)")


def _hit_expr(c: str) -> str:
    """SQL lambda body scoring the context element ``c`` (see :func:`context_sql`)."""
    factor = f"CASE WHEN {_intensified(c)} THEN {c}.p1.factor ELSE CAST(1 AS DECIMAL(4,2)) END"
    sign = f"CASE WHEN {_negated(c)} THEN CAST(-0.5 AS DECIMAL(2,1)) ELSE CAST(1 AS DECIMAL(2,1)) END"
    pol = f"CAST(least(1, greatest(-1, {c}.k.polarity * {factor} * {sign})) AS {HIT_DECIMAL})"
    subj = f"CAST(least(1, greatest(0, {c}.k.subjectivity * {factor})) AS {HIT_DECIMAL})"
    return f"CASE WHEN {c}.k.kind = 'term' THEN named_struct('p', {pol}, 's', {subj}) END"


def label(polarity_sum: Column) -> Column:
    """Negative below 0, Neutral at exactly 0, Positive above 0, NULL for NULL."""
    return (F.when(polarity_sum < 0, "Negative")
            .when(polarity_sum == 0, "Neutral")
            .when(polarity_sum > 0, "Positive"))


def _finish(df: DataFrame, text_col: str, n_col: str, psum: str, ssum: str) -> DataFrame:
    n = F.col(n_col)
    is_null = F.col(text_col).isNull()
    polarity = F.when(~is_null, F.when(n == 0, F.lit(0.0))
                      .otherwise(F.col(psum).cast("double") / n))
    subjectivity = F.when(~is_null, F.when(n == 0, F.lit(0.0))
                          .otherwise(F.col(ssum).cast("double") / n))
    sentiment = F.when(~is_null, label(F.coalesce(F.col(psum), F.lit(0).cast(SUM_DECIMAL))))
    return (df.withColumn("polarity", polarity)
              .withColumn("subjectivity", subjectivity)
              .withColumn("sentiment", sentiment))


def score_with_map(df: DataFrame, text_col: str, lex: Column) -> DataFrame:
    """Add ``processed_text, polarity, subjectivity, sentiment`` in one projection."""
    scored = (df.withColumn("processed_text", clean_standard(F.col(text_col)))
                .withColumn("_tokens", letter_tokens(F.col("processed_text")))
                .withColumn("_lex", F.transform("_tokens", lambda t: F.try_element_at(lex, t))))
    hits = F.expr(f"filter(transform({context_sql('_lex')}, c -> {_hit_expr('c')}), h -> h IS NOT NULL)")
    scored = scored.withColumn("_hits", hits)
    zero = f"CAST(0 AS {SUM_DECIMAL})"
    scored = (scored.withColumn("_n", F.size("_hits"))
              .withColumn("_psum", F.expr(f"aggregate(_hits, {zero}, (a, h) -> CAST(a + h.p AS {SUM_DECIMAL}))"))
              .withColumn("_ssum", F.expr(f"aggregate(_hits, {zero}, (a, h) -> CAST(a + h.s AS {SUM_DECIMAL}))")))
    out = _finish(scored, text_col, "_n", "_psum", "_ssum")
    return out.drop("_tokens", "_lex", "_hits", "_n", "_psum", "_ssum")


def with_own_entries(df: DataFrame, text_col: str, key_cols: list[str], lexicon: DataFrame) -> DataFrame:
    """Add ``_lexicon``: the entries of the words in each row's own text, as a map.

    ``key_cols`` must identify rows. Each row's distinct words are joined with
    the lexicon, so only the words that a text holds ever come together.
    """
    entries = (lexicon.where("word IS NOT NULL").dropDuplicates(["word"])
               .select("word", F.struct("kind", "polarity", "subjectivity", "factor").alias("entry")))
    words = df.select(*key_cols, F.explode(letter_tokens(clean_standard(F.col(text_col)))).alias("word")).distinct()
    found = words.join(entries, "word").groupBy(*key_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "entry"))).alias("_lexicon"))
    return df.join(found, key_cols, "left").select(*df.columns, "_lexicon")


def with_lexicon(df: DataFrame, text_col: str, key_cols: list[str], lexicon: DataFrame) -> tuple[DataFrame, Column]:
    """``df`` and the map in which to look up the words of ``text_col``, by the lexicon's checked size."""
    if lexicon_size(lexicon) <= MAP_LEXICON_LIMIT:
        return df, lexicon_map(lexicon)
    return with_own_entries(df, text_col, key_cols, lexicon), F.col("_lexicon")


def score_with_join(df: DataFrame, text_col: str, key_cols: list[str], lexicon: DataFrame) -> DataFrame:
    """The scores of :func:`score_with_map` for a lexicon of any size."""
    own = with_own_entries(df, text_col, key_cols, lexicon)
    return score_with_map(own, text_col, F.col("_lexicon")).drop("_lexicon")


def score_text(df: DataFrame, text_col: str, lexicon: DataFrame, key_cols: list[str]) -> DataFrame:
    """Score ``text_col``, choosing the plan by the lexicon's checked size."""
    df, entries = with_lexicon(df, text_col, key_cols, lexicon)
    return score_with_map(df, text_col, entries).drop("_lexicon")
