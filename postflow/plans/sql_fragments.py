"""Building blocks of the reference SQL (DuckDB dialect).

The reference statements restate what each job returns in plain SQL over
the same tables, so tests can compare the two engines row for row. They
reuse the regular expressions of :mod:`postflow.functions.text`, which are
written to mean the same in Java and RE2.
"""

from __future__ import annotations

from postflow.functions import text as tx
from postflow.functions.times import PLATFORM_FORM


def lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def clean_standard(col: str) -> str:
    c = col
    for p in tx.STANDARD_DELETIONS:
        c = f"regexp_replace({c}, {lit(p)}, '', 'g')"
    return f"trim(regexp_replace({c}, {lit(tx.NON_LETTER_RUN)}, ' ', 'g'))"


def clean_compat(col: str) -> str:
    c = f"regexp_replace({col}, {lit(tx.COMPAT_URL)}, '', 'g')"
    c = f"regexp_replace({c}, {lit(tx.COMPAT_SHORT_URL)}, '', 'g')"
    c = f"trim({c}, {lit(tx.COMPAT_TRIM_CHARS)})"
    for p, r in [(tx.COMPAT_RETWEET, ""), (tx.COMPAT_MENTION, ""), (tx.COMPAT_PUNCT_RUN, " "),
                 (tx.COMPAT_DIGIT, ""), (tx.COMPAT_HASHTAG, ""), (tx.COMPAT_WORD_MENTION, ""),
                 ("\n", ""), (tx.COMPAT_EMOJI, "")]:
        c = f"regexp_replace({c}, {lit(p)}, {lit(r)}, 'g')"
    return c


def lower_matches(col: str, pattern: str, group: int = 0) -> str:
    return f"list_transform(regexp_extract_all({col}, {lit(pattern)}, {group}), lambda x: lower(x))"


def letter_tokens(col: str) -> str:
    return lower_matches(col, tx.LETTER_RUN)


def hashtags(col: str) -> str:
    return f"list_sort(list_distinct({lower_matches(col, tx.HASHTAG)}))"


def track_tokens(col: str) -> str:
    return lower_matches(col, tx.TRACK_TOKEN)


# RE2 has no look-behind: a mention is '@handle' at the start or after a
# character that is not a letter, digit or underscore.
MENTION_RE2 = r"(?:^|[^\p{L}\p{N}_])@([A-Za-z0-9_]+)"


def mentions(col: str) -> str:
    return lower_matches(col, MENTION_RE2, 1)


def platform_time(col: str) -> str:
    """created_at text read as an instant, as a UTC timestamp (NULL if another form)."""
    return (f"CASE WHEN regexp_full_match({col}, {lit(PLATFORM_FORM.strip('^$'))}) THEN "
            f"timezone('UTC', try_strptime(substr({col}, 5), '%b %d %H:%M:%S %z %Y')) END")


def utc(col: str) -> str:
    return f"timezone('UTC', {col})"


CURRENT = ("current AS (SELECT * FROM posts "
           "QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)")


def scored(source: str, key: str, text: str) -> str:
    """CTEs ``toks, hits, scored`` scoring ``text`` of relation ``source`` keyed by ``key``.

    ``scored`` holds ``key, processed_text, polarity, subjectivity, sentiment``.
    """
    return f"""
    prep AS (SELECT {key} AS k, {text} AS t, {clean_standard(text)} AS processed_text FROM {source}),
    tl AS (SELECT k, {letter_tokens('processed_text')} AS tokens FROM prep),
    toks AS (SELECT k, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos FROM tl),
    ctx AS (SELECT toks.k, toks.pos, lx.kind, lx.polarity, lx.subjectivity, lx.factor,
                   lag(lx.kind, 1) OVER w AS k1, lag(lx.factor, 1) OVER w AS f1, lag(lx.kind, 2) OVER w AS k2
            FROM toks LEFT JOIN lexicon lx ON lx.word = toks.tok
            WINDOW w AS (PARTITION BY toks.k ORDER BY toks.pos)),
    hits AS (SELECT k,
               CAST(least(1, greatest(-1, polarity * (CASE WHEN coalesce(k1 = 'intensifier', false) THEN f1 ELSE 1 END)
                    * (CASE WHEN coalesce(k1 = 'negator', false)
                             OR (coalesce(k1 = 'intensifier', false) AND coalesce(k2 = 'negator', false))
                            THEN -0.5 ELSE 1 END))) AS DECIMAL(16,6)) AS p,
               CAST(least(1, greatest(0, subjectivity * (CASE WHEN coalesce(k1 = 'intensifier', false) THEN f1 ELSE 1 END)))
                    AS DECIMAL(16,6)) AS s
             FROM ctx WHERE kind = 'term'),
    agg AS (SELECT k, count(*) AS n, sum(p) AS ps, sum(s) AS ss FROM hits GROUP BY k),
    scored AS (SELECT prep.k AS {key}, prep.processed_text,
        CASE WHEN prep.t IS NULL THEN NULL WHEN agg.n IS NULL THEN 0.0 ELSE CAST(agg.ps AS DOUBLE) / agg.n END AS polarity,
        CASE WHEN prep.t IS NULL THEN NULL WHEN agg.n IS NULL THEN 0.0 ELSE CAST(agg.ss AS DOUBLE) / agg.n END AS subjectivity,
        CASE WHEN prep.t IS NULL THEN NULL WHEN coalesce(agg.ps, 0) < 0 THEN 'Negative'
             WHEN coalesce(agg.ps, 0) = 0 THEN 'Neutral' ELSE 'Positive' END AS sentiment
      FROM prep LEFT JOIN agg ON agg.k = prep.k)"""


def feed_posts(extra: str = "") -> str:
    """CTE ``fp``: feed post lines with their fields (DuckDB JSON functions)."""
    return f"""
    fp AS (SELECT file_name, line_no, landed_at, line,
             TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) AS id,
             json_extract_string(line, '$.created_at') AS created_at,
             json_extract_string(line, '$.text') AS text,
             json_extract_string(line, '$.lang') AS lang,
             TRY_CAST(json_extract_string(line, '$.retweet_count') AS BIGINT) AS retweet_count,
             TRY_CAST(json_extract_string(line, '$.favorite_count') AS BIGINT) AS favorite_count,
             json_extract_string(line, '$.extended_tweet.full_text') AS full_text,
             TRY_CAST(json_extract_string(line, '$.user.id') AS BIGINT) AS user_id,
             json_extract_string(line, '$.user.name') AS user_name,
             json_extract_string(line, '$.user.screen_name') AS user_screen_name,
             json_extract_string(line, '$.user.location') AS user_location,
             json_extract_string(line, '$.timestamp_ms') AS timestamp_ms{extra}
           FROM (SELECT * REPLACE (CASE WHEN json_valid(line) THEN line END AS line) FROM feed_lines)
           WHERE coalesce(json_type(line) = 'OBJECT' AND json_type(line, '$.text') = 'VARCHAR'
                          AND json_type(line, '$.user') = 'OBJECT' AND json_exists(line, '$.id'), false))"""


def topic_text() -> str:
    """CTE ``tm``: topic messages with ``txt`` (UTF-8 text or NULL) and ``ok`` (a JSON object)."""
    return """
    tm0 AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM topic_messages),
    tm1 AS (SELECT * REPLACE (CASE WHEN json_valid(txt) THEN txt END AS txt), txt AS raw_text FROM tm0),
    tm AS (SELECT *, coalesce(json_type(txt) = 'OBJECT', false) AS ok FROM tm1)"""


def post_messages() -> str:
    """CTE ``pm``: messages whose tweet is an object with id and string text."""
    return topic_text() + """,
    pm AS (SELECT partition, "offset", "timestamp",
             TRY_CAST(json_extract_string(txt, '$.tweet.id') AS BIGINT) AS id,
             json_extract_string(txt, '$.tweet.text') AS text,
             timezone('UTC', try_cast(json_extract_string(txt, '$.tweet.created_at') AS TIMESTAMPTZ)) AS created,
             coalesce(json_extract_string(txt, '$.date_time'), json_extract_string(txt, '$.tweet_datetime')) AS date_time
           FROM tm
           WHERE ok AND json_type(txt, '$.tweet') = 'OBJECT' AND json_type(txt, '$.tweet.text') = 'VARCHAR'
             AND json_exists(txt, '$.tweet.id'))"""
