"""Reference SQL (DuckDB) for the report jobs in :mod:`postflow.plans.reports` and reviews."""

from postflow.functions import text as tx
from postflow.plans import sql_fragments as q

_SCORED = f"{q.CURRENT}, {q.scored('current', 'id', 'text')}"

DASHBOARD_TOPIC_LIST_SQL = f"""
WITH {q.CURRENT}, t AS (SELECT unnest({q.hashtags('text')}) AS tag FROM current)
SELECT tag, count(*) AS n_posts FROM t GROUP BY tag"""

DASHBOARD_TOPIC_SERIES_SQL = f"""
WITH {_SCORED},
  x AS (SELECT s.sentiment, s.polarity, s.subjectivity, date_trunc('hour', {q.platform_time('c.created_at')}) AS hour,
               unnest({q.hashtags('c.text')}) AS tag
        FROM current c JOIN scored s USING (id) WHERE {q.platform_time('c.created_at')} IS NOT NULL)
SELECT tag, hour, count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral,
       count(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
       avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity
FROM x GROUP BY tag, hour"""

DASHBOARD_TERM_FREQUENCIES_SQL = f"""
WITH {q.CURRENT},
  t AS (SELECT unnest({q.letter_tokens(q.clean_standard('text'))}) AS term FROM current),
  c AS (SELECT term, count(*) AS n FROM t WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM c ORDER BY n DESC, term LIMIT 100"""

HOURLY_COUNTS_ZERO_FILL_SQL = f"""
WITH {q.CURRENT},
  h AS (SELECT unnest(range(TIMESTAMP '2024-03-04 00:00:00', TIMESTAMP '2024-04-01 00:00:00', INTERVAL 1 HOUR)) AS hour),
  c AS (SELECT date_trunc('hour', {q.platform_time('created_at')}) AS hour, count(*) AS n FROM current GROUP BY 1)
SELECT h.hour, coalesce(c.n, 0) AS n_posts FROM h LEFT JOIN c USING (hour)"""

SENTIMENT_SHARE_BY_LANG_SQL = f"""
WITH {_SCORED},
  x AS (SELECT c.lang, s.sentiment FROM current c JOIN scored s USING (id)
        WHERE c.text IS NOT NULL AND c.lang IS NOT NULL),
  l AS (SELECT lang, count(*) AS total FROM x GROUP BY lang),
  g AS (SELECT lang, total, unnest(['Negative', 'Neutral', 'Positive']) AS sentiment FROM l)
SELECT g.lang, g.sentiment, count(x.lang) AS n_posts, count(x.lang) / g.total AS share
FROM g LEFT JOIN x ON x.lang = g.lang AND x.sentiment = g.sentiment
GROUP BY g.lang, g.sentiment, g.total"""

LANGUAGE_MIX_DAILY_SQL = f"""
WITH {q.CURRENT},
  c AS (SELECT CAST({q.platform_time('created_at')} AS DATE) AS day, lang, count(*) AS n_posts
        FROM current WHERE {q.platform_time('created_at')} IS NOT NULL GROUP BY 1, 2)
SELECT day, lang, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY day) AS share FROM c"""

RETWEET_SHARE_DAILY_SQL = f"""
WITH {q.CURRENT},
  c AS (SELECT CAST({q.platform_time('created_at')} AS DATE) AS day,
               coalesce(starts_with(text, 'RT @'), false) AS rt, favorite_count FROM current)
SELECT day, count(*) AS n_posts, count(*) FILTER (WHERE rt) AS n_retweets,
       count(*) FILTER (WHERE rt) / count(*) AS retweet_share,
       avg(favorite_count) FILTER (WHERE NOT rt) AS avg_favorites_original
FROM c WHERE day IS NOT NULL GROUP BY day"""

USER_ACTIVITY_SESSIONS_SQL = f"""
WITH {q.CURRENT},
  p AS (SELECT "user".id AS user_id, {q.platform_time('created_at')} AS t FROM current),
  g AS (SELECT user_id, t, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS prev FROM p WHERE t IS NOT NULL),
  s AS (SELECT user_id, t, sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_posts FROM s GROUP BY user_id, sid"""

USER_REACH_SESSIONS_SQL = f"""
WITH {q.CURRENT},
  p AS (SELECT "user".id AS user_id, {q.platform_time('created_at')} AS t, "user".followers_count AS f FROM current),
  g AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS prev FROM p WHERE t IS NOT NULL),
  s AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY t) AS sid FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_posts, CAST(sum(f) AS BIGINT) AS reach
FROM s GROUP BY user_id, sid"""

FOLLOWERS_REACH_BY_TAG_SQL = f"""
WITH {q.CURRENT},
  f AS (SELECT "user".id AS user_id, arg_max_null("user".followers_count, (received_at, "user".followers_count)) AS followers
        FROM posts GROUP BY "user".id),
  u AS (SELECT DISTINCT "user".id AS user_id, unnest({q.hashtags('text')}) AS tag FROM current)
SELECT tag, count(DISTINCT u.user_id) AS n_authors, CAST(sum(f.followers) AS BIGINT) AS reach
FROM u LEFT JOIN f USING (user_id) GROUP BY tag"""

LEXICON_COVERAGE_SQL = f"""
WITH {q.CURRENT},
  t AS (SELECT id, lang, {q.letter_tokens(q.clean_standard('text'))} AS toks FROM current WHERE text IS NOT NULL),
  terms AS (SELECT DISTINCT word FROM lexicon WHERE kind = 'term'),
  h AS (SELECT x.id, count(*) AS nh FROM (SELECT id, unnest(toks) AS tok FROM t) x JOIN terms ON terms.word = x.tok
        GROUP BY x.id),
  p AS (SELECT t.lang, len(t.toks) AS nt, coalesce(h.nh, 0) AS nh FROM t LEFT JOIN h USING (id))
SELECT lang, count(*) AS n_posts, count(*) FILTER (WHERE nh > 0) AS n_posts_hit,
       CAST(sum(nt) AS BIGINT) AS n_tokens, CAST(sum(nh) AS BIGINT) AS n_hits,
       CASE WHEN sum(nt) > 0 THEN sum(nh) / sum(nt) END AS hit_rate
FROM p GROUP BY lang"""

SENTIMENT_DRIFT_BY_USER_SQL = f"""
WITH {_SCORED},
  x AS (SELECT c."user".id AS user_id, s.polarity, {q.platform_time('c.created_at')} < TIMESTAMP '2024-03-18' AS first
        FROM current c JOIN scored s USING (id)
        WHERE c.text IS NOT NULL AND {q.platform_time('c.created_at')} IS NOT NULL),
  g AS (SELECT user_id, count(*) FILTER (WHERE first) AS n_first, count(*) FILTER (WHERE NOT first) AS n_second,
               avg(polarity) FILTER (WHERE first) AS avg_first, avg(polarity) FILTER (WHERE NOT first) AS avg_second
        FROM x GROUP BY user_id)
SELECT *, avg_second - avg_first AS drift FROM g WHERE n_first >= 3 AND n_second >= 3"""

ENGAGEMENT_GROWTH_SQL = f"""
SELECT id, count(DISTINCT received_at) AS n_captures, {q.utc('min(received_at)')} AS first_at,
       {q.utc('max(received_at)')} AS last_at,
       arg_max_null(retweet_count, received_at) - arg_min_null(retweet_count, received_at) AS retweet_growth,
       arg_max_null(favorite_count, received_at) - arg_min_null(favorite_count, received_at) AS favorite_growth
FROM posts GROUP BY id HAVING count(DISTINCT received_at) >= 2"""

USER_PROFILE_LATEST_SQL = f"""
SELECT "user".id AS user_id,
       arg_max_null("user".screen_name, (received_at, "user".followers_count, id)) AS screen_name,
       arg_max_null("user".name, (received_at, "user".followers_count, id)) AS name,
       arg_max_null("user".location, (received_at, "user".followers_count, id)) AS location,
       arg_max_null("user".description, (received_at, "user".followers_count, id)) AS description,
       arg_max_null("user".followers_count, (received_at, "user".followers_count, id)) AS followers_count,
       {q.utc('min(received_at)')} AS first_seen, {q.utc('max(received_at)')} AS last_seen,
       count(DISTINCT id) AS n_posts
FROM posts GROUP BY "user".id"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH {q.CURRENT},
  t AS (SELECT id, unnest({q.hashtags('text')}) AS tag FROM current)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY a.tag, b.tag"""

MENTION_COUNTS_SQL = f"""
WITH {q.CURRENT},
  m AS (SELECT id, unnest({q.mentions('text')}) AS handle,
               lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+)', 1)) AS rt FROM current),
  p AS (SELECT id, handle, count(*) AS k, bool_or(rt = handle) AS is_rt FROM m GROUP BY id, handle)
SELECT handle, CAST(sum(k) AS BIGINT) AS n_mentions, count(*) FILTER (WHERE is_rt) AS n_retweets, count(*) AS n_posts
FROM p GROUP BY handle"""

URL_HOST_COUNTS_SQL = f"""
WITH {q.CURRENT},
  l AS (SELECT id, regexp_replace(unnest({q.lower_matches('text', tx.LINK_HOST, 1)}), ':[0-9]*$', '') AS host
        FROM current)
SELECT host, count(*) AS n_links, count(DISTINCT id) AS n_posts FROM l GROUP BY host"""

EMOJI_COUNTS_SQL = f"""
WITH {q.CURRENT},
  c AS (SELECT id, text FROM current WHERE text IS NOT NULL),
  e AS (SELECT id, unnest(regexp_extract_all(text, {q.lit(tx.EMOJI_POINT)})) AS emoji FROM c),
  n AS (SELECT count(*) AS total FROM c)
SELECT CAST(unicode(emoji) AS INTEGER) AS code_point, emoji, count(*) AS n, count(DISTINCT id) AS n_posts,
       count(DISTINCT id) / any_value(total) AS post_share
FROM e, n GROUP BY emoji"""

NOTEBOOK_HASHTAG_COUNTS_SQL = f"""
WITH {q.CURRENT},
  t AS (SELECT unnest(regexp_extract_all(translate(text, '"''()\\.', '      '), {q.lit(tx.NOT_WS + '+')})) AS tag
        FROM current WHERE text IS NOT NULL)
SELECT tag, count(*) AS n FROM t
WHERE regexp_matches(tag, '(?:^|[^\\p{{L}}\\p{{N}}_])#[\\p{{L}}\\p{{N}}_]*[A-Za-z][\\p{{L}}\\p{{N}}_]*')
GROUP BY tag"""

TFIDF_FEATURES_SQL = f"""
WITH {q.CURRENT},
  c AS (SELECT id, text FROM current WHERE text IS NOT NULL),
  n AS (SELECT count(*) AS n_docs FROM c),
  t AS (SELECT id, unnest({q.letter_tokens(q.clean_standard('text'))}) AS term FROM c),
  tf AS (SELECT id, term, count(*) AS tf FROM t GROUP BY id, term),
  df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.id, tf.term, tf.tf, df.df, ln((n.n_docs + 1) / (df.df + 1)) AS idf,
       tf.tf * ln((n.n_docs + 1) / (df.df + 1)) AS tfidf
FROM tf JOIN df USING (term), n"""

REVIEW_LABEL_CONFLICTS_SQL = """
SELECT text, count(*) AS n_reviews, list_sort(list(review_id)) AS review_ids,
       list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS labels,
       len(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) = 2 AS conflict
FROM film_reviews GROUP BY text HAVING count(*) >= 2"""

REVIEW_LEXICON_AGREEMENT_SQL = f"""
WITH r AS (SELECT review_id, label, text FROM film_reviews WHERE label IS NOT NULL),
  {q.scored('r', 'review_id', 'text')},
  x AS (SELECT r.label, s.sentiment FROM r JOIN scored s USING (review_id)),
  l AS (SELECT label, count(*) AS total FROM x GROUP BY label),
  g AS (SELECT label, total, unnest(['Negative', 'Neutral', 'Positive']) AS sentiment FROM l)
SELECT g.label, g.sentiment, count(x.label) AS n_reviews, count(x.label) / g.total AS share
FROM g LEFT JOIN x ON x.label = g.label AND x.sentiment = g.sentiment
GROUP BY g.label, g.sentiment, g.total"""
