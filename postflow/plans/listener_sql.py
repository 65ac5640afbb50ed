"""Reference SQL (DuckDB) for the listener-file jobs (batch and streaming)."""

from postflow.plans import sql_fragments as q

_FP_EXTRA = """,
             json_type(line, '$.place') AS place_type,
             json_extract_string(line, '$.place.id') AS place_id,
             json_extract_string(line, '$.place.name') AS place_name,
             TRY_CAST(json_extract(line, '$.place.bounding_box.coordinates[0][0]') AS DOUBLE[]) AS vertex"""

# JSON functions only see lines that are valid JSON (NULL otherwise).
_J = "(CASE WHEN json_valid(line) THEN line END)"
_OBJ = f"coalesce(json_type({_J}) = 'OBJECT', false)"
_POST = (f"coalesce(json_type({_J}) = 'OBJECT' AND json_type({_J}, '$.text') = 'VARCHAR' "
         f"AND json_type({_J}, '$.user') = 'OBJECT' AND json_exists({_J}, '$.id'), false)")

LOAD_ENGAGEMENT_SQL = f"""
WITH {q.feed_posts()},
  f AS (SELECT * FROM fp QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name, line_no) = 1)
SELECT user_id, user_screen_name AS "user", id AS tweet_id, text AS tweet, {q.platform_time('created_at')} AS created_at,
       lang, retweet_count, favorite_count AS favorites_count
FROM f"""

RAW_ARCHIVE_SQL = f"""
SELECT file_name, line_no, line AS tweet FROM feed_lines WHERE {_OBJ}"""

FEED_FIELD_PRESENCE_SQL = f"""
WITH k AS (SELECT line, unnest(json_keys({_J})) AS field FROM feed_lines WHERE {_OBJ}),
  t AS (SELECT field, json_type({_J}, '$."' || field || '"') AS ty FROM k)
SELECT field, count(*) AS n_lines, count(*) FILTER (WHERE ty = 'NULL') AS n_null,
       count(*) FILTER (WHERE ty = 'OBJECT') AS n_object
FROM t GROUP BY field"""

LANDING_FILE_STATS_SQL = f"""
WITH c AS (SELECT file_name, landed_at,
             CASE WHEN {_POST} THEN 'post'
                  WHEN {_OBJ} AND json_exists({_J}, '$.limit') THEN 'limit'
                  WHEN {_OBJ} AND json_exists({_J}, '$.delete') THEN 'delete' ELSE 'invalid' END AS kind,
             line FROM feed_lines),
  g AS (SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE kind = 'post') AS n_posts,
          count(*) FILTER (WHERE kind = 'limit') AS n_limit, count(*) FILTER (WHERE kind = 'delete') AS n_delete,
          count(*) FILTER (WHERE kind = 'invalid') AS n_invalid, max(landed_at) AS landed_at,
          max(CASE WHEN kind = 'post' THEN epoch_ms(TRY_CAST(json_extract_string({_J}, '$.timestamp_ms') AS BIGINT)) END)
            AS last_receipt
        FROM c GROUP BY file_name)
SELECT file_name, n_lines, n_posts, n_limit, n_delete, n_invalid, {q.utc('landed_at')} AS landed_at, last_receipt,
       CAST(trunc((epoch_us({q.utc('landed_at')}) - epoch_us(last_receipt)) / 1000000) AS BIGINT) AS delay_seconds
FROM g"""

APPLY_DELETIONS_SQL = f"""
WITH {q.CURRENT},
  d AS (SELECT TRY_CAST(json_extract_string({_J}, '$.delete.status.id') AS BIGINT) AS id FROM feed_lines
        WHERE {_OBJ} AND json_exists({_J}, '$.delete') AND NOT ({_POST}) AND NOT json_exists({_J}, '$.limit'))
SELECT id, {q.utc('received_at')} AS received_at, text FROM current
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.id = current.id)"""

UNION_POST_SOURCES_SQL = f"""
WITH {q.feed_posts()}, {q.post_messages()}
SELECT 'archive' AS source, id, text FROM posts
UNION ALL SELECT 'listener', id, text FROM fp
UNION ALL SELECT 'topic', id, text FROM pm"""

SOURCE_RECONCILIATION_SQL = f"""
WITH u AS ({UNION_POST_SOURCES_SQL})
SELECT id, count(*) FILTER (WHERE source = 'archive') AS n_archive, count(*) FILTER (WHERE source = 'listener') AS n_listener,
       count(*) FILTER (WHERE source = 'topic') AS n_topic, count(DISTINCT text) AS n_texts
FROM u WHERE id IS NOT NULL GROUP BY id"""

ARCHIVE_MINUS_LISTENER_SQL = f"""
WITH {q.feed_posts()}
SELECT id, {q.utc('received_at')} AS received_at FROM posts p
WHERE NOT EXISTS (SELECT 1 FROM fp WHERE fp.id = p.id)"""

_PIECES = """
  pc AS (SELECT *, regexp_split_to_array(coalesce(full_text, text), '[ \\t\\n\\x0B\\f\\r]') AS pieces FROM fp),
  px AS (SELECT *, unnest(pieces) AS piece, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS position FROM pc)"""

STREAM_TOKENS_SQL = f"""
WITH {q.feed_posts()}, {_PIECES}
SELECT file_name, line_no, position, piece AS tweet, created_at, user_name, user_screen_name, user_location FROM px"""

STREAM_HASHTAGS_SQL = f"""
WITH {q.feed_posts()}, {_PIECES}
SELECT file_name, line_no, position, user_name, created_at, user_location, user_screen_name, 'tweets' AS namespace,
       piece AS tag
FROM px WHERE starts_with(piece, '#') AND list_contains({q.track_tokens('text')}, '#voltix')"""

STREAM_PLACES_SQL = f"""
WITH {q.feed_posts(_FP_EXTRA)}
SELECT file_name, line_no, id, created_at, text, user_id, user_name, user_screen_name, place_id, place_name, vertex
FROM fp WHERE place_type = 'OBJECT'"""

INCREMENTAL_FILE_INGEST_SQL = f"""
WITH {q.feed_posts(_FP_EXTRA)},
  f AS (SELECT * FROM fp QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name, line_no) = 1)
SELECT id, created_at, text, lang, retweet_count, favorite_count, full_text, user_id, user_screen_name AS screen_name,
       place_id, epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) AS received_at, file_name
FROM f"""

CONSUME_FANOUT_TOPICS_SQL = f"""
WITH hashtags AS ({STREAM_HASHTAGS_SQL}), tokens AS ({STREAM_TOKENS_SQL}),
  m AS (SELECT 'hashtags' AS topic, user_screen_name, file_name, line_no FROM hashtags
        UNION ALL SELECT 'tokens', user_screen_name, file_name, line_no FROM tokens)
SELECT topic, user_screen_name, count(*) AS n_messages, count(DISTINCT (file_name, line_no)) AS n_posts
FROM m GROUP BY topic, user_screen_name"""
