"""Reference SQL (DuckDB) for the archive jobs in :mod:`postflow.plans.archive`."""

from postflow.plans import sql_fragments as q

CURRENT_POSTS_SQL = f"""
WITH {q.CURRENT}
SELECT id, created_at, text, lang, retweet_count, favorite_count, extended_tweet, "user", place,
       {q.utc('received_at')} AS received_at
FROM current"""

CLEAN_TEXT_STANDARD_SQL = f"""
WITH {q.CURRENT}
SELECT id, {q.clean_standard('text')} AS clean_text FROM current"""

CLEAN_TEXT_COMPAT_SQL = f"""
WITH {q.CURRENT}
SELECT id, {q.clean_compat('text')} AS clean_text FROM current"""

SCORE_POSTS_SQL = f"""
WITH {q.CURRENT}, {q.scored('current', 'id', 'text')}
SELECT c.id, c.text, s.processed_text, s.polarity, s.subjectivity, s.sentiment,
       {q.hashtags('c.text')} AS tags
FROM current c JOIN scored s USING (id)"""

HASHTAG_SENTIMENT_SUMMARY_SQL = f"""
WITH {q.CURRENT}, {q.scored('current', 'id', 'text')},
  tagged AS (SELECT s.sentiment, s.polarity, unnest({q.hashtags('c.text')}) AS tag
             FROM current c JOIN scored s USING (id) WHERE c.text IS NOT NULL)
SELECT tag, sentiment, count(*) AS n_posts, avg(polarity) AS avg_polarity
FROM tagged GROUP BY tag, sentiment"""

# DuckDB upper-cases 'ß' to 'ẞ'; full case mapping gives 'SS'.
UPPER_CASE_TEXTS_SQL = f"""
WITH {q.CURRENT}
SELECT id, upper(replace(text, 'ß', 'ss')) AS upper_text FROM current"""

SPLIT_SPACE_PIECES_SQL = f"""
WITH {q.CURRENT},
  s AS (SELECT id, string_split(text, ' ') AS pieces FROM current WHERE text IS NOT NULL)
SELECT id, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS position, unnest(pieces) AS piece FROM s"""

CHARACTER_COUNTS_SQL = f"""
WITH {q.CURRENT},
  ch AS (SELECT id, unnest(regexp_extract_all(text, '(?s).')) AS ch FROM current WHERE text IS NOT NULL)
SELECT CAST(unicode(ch) AS INTEGER) AS code_point, ch, count(*) AS n, count(DISTINCT id) AS n_posts
FROM ch GROUP BY ch"""

HYPHENATED_NAMES_SQL = """
SELECT "user".name AS name, count(DISTINCT "user".id) AS n_authors
FROM posts WHERE contains("user".name, '-') GROUP BY "user".name"""

DISTINCT_AUTHORS_SQL = """
SELECT DISTINCT "user".id AS user_id, "user".id_str AS id_str, "user".name AS name,
       "user".screen_name AS screen_name, "user".location AS location,
       "user".description AS description, "user".followers_count AS followers_count
FROM posts"""

AUTHORS_BY_INITIAL_SQL = """
WITH h AS (SELECT DISTINCT "user".screen_name AS h FROM posts WHERE "user".screen_name IS NOT NULL)
SELECT upper(substr(h, 1, 1)) AS initial, list_sort(list(h)) AS handles, count(*) AS n
FROM h GROUP BY upper(substr(h, 1, 1))"""

POST_IDS_BY_USER_SQL = """
WITH p AS (SELECT DISTINCT "user".id AS user_id, id FROM posts)
SELECT user_id, list_sort(list(id)) AS post_ids, count(*) AS n_posts FROM p GROUP BY user_id"""

ENGAGEMENT_TOTALS_SQL = f"""
WITH {q.CURRENT}
SELECT count(*) AS n_posts, CAST(sum(retweet_count) AS BIGINT) AS total_retweets,
       CAST(sum(favorite_count) AS BIGINT) AS total_favorites
FROM current"""

ENGAGEMENT_BY_USER_SQL = f"""
WITH {q.CURRENT}
SELECT "user".id AS user_id, count(*) AS n_posts, CAST(sum(retweet_count) AS BIGINT) AS retweets,
       CAST(sum(favorite_count) AS BIGINT) AS favorites
FROM current GROUP BY "user".id"""

LATEST_POSTS_PREVIEW_SQL = f"""
WITH {q.CURRENT}
SELECT CAST(row_number() OVER (ORDER BY received_at DESC, id DESC) AS INTEGER) AS rank, id,
       {q.utc('received_at')} AS received_at, "user".screen_name AS screen_name, text
FROM current ORDER BY received_at DESC, id DESC LIMIT 20"""

KEYED_SAMPLE_POSTS_SQL = f"""
WITH {q.CURRENT}
SELECT id, {q.utc('received_at')} AS received_at, text FROM current
WHERE CAST(('0x' || substr(md5('9:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) < CAST(0.5 * 4294967296 AS UBIGINT)"""

TOP_AUTHORS_SQL = f"""
WITH {q.CURRENT},
  u AS (SELECT "user".id AS user_id, count(*) AS n_posts,
               arg_max_null("user".screen_name, (received_at, id)) AS screen_name FROM current GROUP BY "user".id),
  t AS (SELECT count(*) AS total FROM current)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, user_id) AS INTEGER) AS rank, user_id, screen_name, n_posts,
       n_posts / total AS share
FROM u, t ORDER BY n_posts DESC, user_id LIMIT 20"""

PLACE_ACTIVITY_SQL = f"""
WITH {q.CURRENT}, {q.scored('current', 'id', 'text')}
SELECT c.place.id AS place_id, max(c.place.name) AS place_name,
       max(c.place.bounding_box.coordinates[1][1])[1] AS lon,
       max(c.place.bounding_box.coordinates[1][1])[2] AS lat,
       count(*) AS n_posts, count(DISTINCT c."user".id) AS n_authors,
       avg(CASE WHEN c.text IS NOT NULL THEN s.polarity END) AS avg_polarity
FROM current c JOIN scored s USING (id) WHERE c.place IS NOT NULL GROUP BY c.place.id"""

PARSE_CREATED_AT_SQL = f"""
WITH {q.CURRENT}
SELECT id, created_at, {q.platform_time('created_at')} AS created_ts FROM current"""

AUTHOR_RECORD_TEXT_SQL = f"""
WITH {q.CURRENT},
  r AS (SELECT id, coalesce("user".id_str, 'None') || coalesce(created_at, 'None') || coalesce(text, 'None') AS record
        FROM current)
SELECT id, record, CAST(length(record) AS INTEGER) AS record_length FROM r"""

DELIMITED_ROUND_TRIP_SQL = f"""
WITH {q.CURRENT}
SELECT id, "user".id_str AS id_str, created_at, text, "user".description AS description,
       CAST("user".followers_count AS VARCHAR) AS followers_count, "user".location AS location,
       CAST(favorite_count AS VARCHAR) AS favorite_count, CAST(retweet_count AS VARCHAR) AS retweet_count
FROM current"""

SEARCH_DELIMITED_EXPORT_SQL = f"""
WITH {q.CURRENT},
  m AS (SELECT *, {q.platform_time('created_at')} AS ts FROM current
        WHERE list_contains({q.track_tokens('text')}, 'vexora') OR list_contains({q.track_tokens('text')}, '#vexora')),
  r AS (SELECT id, ts,
          coalesce("user".id_str, 'None') || ';' || coalesce(created_at, 'None') || ';' || coalesce(text, 'None') || ';'
          || coalesce("user".description, 'None') || ';' || coalesce(CAST("user".followers_count AS VARCHAR), 'None') || ';'
          || coalesce("user".location, 'None') || ';' || coalesce(CAST(favorite_count AS VARCHAR), 'None') || ';'
          || coalesce(CAST(retweet_count AS VARCHAR), 'None') || ';' AS record
        FROM m)
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, id DESC) AS INTEGER) AS rank, id, record
FROM r ORDER BY ts DESC NULLS LAST, id DESC LIMIT 700"""

SQL_VIEW_REPORT_SQL = f"""
WITH {q.CURRENT}
SELECT lang, count(*) AS n_posts, count(*) FILTER (WHERE place IS NOT NULL) AS n_with_place,
       count(*) FILTER (WHERE extended_tweet IS NOT NULL) AS n_long
FROM current GROUP BY lang"""

GEO_RADIUS_POSTS_SQL = f"""
WITH {q.CURRENT},
  v AS (SELECT id, place.name AS place_name, place.bounding_box.coordinates[1][1][1] AS lon,
               place.bounding_box.coordinates[1][1][2] AS lat
        FROM current WHERE place.bounding_box.coordinates[1][1] IS NOT NULL),
  d AS (SELECT *, 2 * 6371.0088 * asin(least(1.0, sqrt(
            pow(sin((radians(lat) - radians(45.7640)) / 2), 2)
            + cos(radians(45.7640)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(4.8357)) / 2), 2)))) AS distance_km
        FROM v)
SELECT id, place_name, lon, lat, distance_km FROM d WHERE distance_km <= 10"""
