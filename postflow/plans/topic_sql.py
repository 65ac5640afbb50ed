"""Reference SQL (DuckDB) for the topic jobs in :mod:`postflow.plans.topic`."""

from postflow.functions import text as tx
from postflow.plans import sql_fragments as q

_VALID = q.topic_text() + """,
  vm AS (SELECT partition, "offset", txt, json_type(txt, '$.tweet') AS tt FROM tm
         WHERE ok AND (json_type(txt, '$.tweet') = 'VARCHAR'
                       OR (json_type(txt, '$.tweet') = 'OBJECT' AND json_type(txt, '$.tweet.text') = 'VARCHAR'))),
  msg AS (SELECT partition, "offset",
            CASE WHEN tt = 'OBJECT' THEN TRY_CAST(json_extract_string(txt, '$.tweet.id') AS BIGINT) END AS id,
            CASE WHEN tt = 'OBJECT' THEN json_extract_string(txt, '$.tweet.text')
                 ELSE json_extract_string(txt, '$.tweet') END AS tweet,
            coalesce(json_extract_string(txt, '$.date_time'), json_extract_string(txt, '$.tweet_datetime'))
              AS tweet_datetime
          FROM vm)"""

STREAM_SENTIMENT_SQL = f"""
WITH {_VALID}, keyed AS (SELECT *, partition * 10000000000 + "offset" AS k FROM msg),
  {q.scored('keyed', 'k', 'tweet')}
SELECT m.partition, m."offset", m.id, m.tweet, m.tweet_datetime, s.processed_text, s.polarity, s.subjectivity,
       s.sentiment, {q.hashtags('m.tweet')} AS tags
FROM keyed m JOIN scored s USING (k)"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH {q.post_messages()},
  d AS (SELECT partition, "offset", id, created, {q.utc('"timestamp"')} AS sent,
          CAST(trunc((epoch_us({q.utc('"timestamp"')}) - epoch_us(created)) / 1000000) AS BIGINT) AS delay_seconds
        FROM pm)
SELECT * FROM d WHERE delay_seconds > 3600"""

TOPIC_LAG_REPORT_SQL = f"""
WITH {q.topic_text()},
  t AS (SELECT topic, partition, {q.utc('"timestamp"')} AS sent,
          CASE WHEN json_type(txt, '$.tweet.created_at') = 'VARCHAR'
               THEN timezone('UTC', try_cast(json_extract_string(txt, '$.tweet.created_at') AS TIMESTAMPTZ)) END AS created
        FROM tm),
  l AS (SELECT *, (epoch_us(sent) - epoch_us(created)) / 1000000 AS lag FROM t)
SELECT topic, partition, date_trunc('minute', sent) AS minute, count(*) AS n_messages, count(lag) AS n_timed,
       avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM l GROUP BY ALL"""

NORMALIZE_ENVELOPE_TIMES_SQL = f"""
WITH {q.topic_text()},
  s AS (SELECT partition, "offset",
          coalesce(json_extract_string(txt, '$.date_time'), json_extract_string(txt, '$.tweet_datetime')) AS stamp
        FROM tm WHERE ok),
  p AS (SELECT *, CASE WHEN regexp_full_match(stamp, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
                       THEN try_strptime(stamp, '%Y-%m-%d %H:%M:%S') END AS t FROM s)
SELECT partition, "offset", stamp, strftime(t, '%Y-%m-%d %H:%M:%S') AS local_text, t - INTERVAL 1 HOUR AS utc_time
FROM p"""

STREAM_DEDUPE_MESSAGES_SQL = f"""
WITH {q.post_messages()}
SELECT id, text, created, date_time, partition, "offset" FROM pm
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") = 1"""

STREAM_WINDOWED_SENTIMENT_SQL = f"""
WITH {q.post_messages()}, keyed AS (SELECT *, partition * 10000000000 + "offset" AS k FROM pm),
  {q.scored('keyed', 'k', 'text')}
SELECT date_trunc('hour', m.created) AS window_start, date_trunc('hour', m.created) + INTERVAL 1 HOUR AS window_end,
       s.sentiment, count(*) AS n_messages, avg(s.polarity) AS avg_polarity
FROM keyed m JOIN scored s USING (k) WHERE m.created IS NOT NULL GROUP BY 1, 2, 3"""

TRENDING_HASHTAGS_SLIDING_SQL = f"""
WITH {q.post_messages()},
  t AS (SELECT created, unnest({q.hashtags('text')}) AS tag FROM pm WHERE created IS NOT NULL),
  w AS (SELECT tag, time_bucket(INTERVAL 15 MINUTE, created) - INTERVAL 15 MINUTE * unnest([0, 1, 2, 3]) AS window_start
        FROM t),
  c AS (SELECT window_start, tag, count(*) AS n FROM w GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank FROM c)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(rank AS INTEGER) AS rank, tag, n
FROM r WHERE rank <= 10"""

HOURLY_SENTIMENT_ROLLUP_SQL = f"""
WITH {q.post_messages()},
  first AS (SELECT *, partition * 10000000000 + "offset" AS k FROM pm
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") = 1),
  {q.scored('first', 'k', 'text')},
  tagged AS (SELECT unnest({q.hashtags('f.text')}) AS tag, date_trunc('hour', f.created) AS hour, s.sentiment, s.polarity,
                    s.subjectivity FROM first f JOIN scored s USING (k) WHERE f.created IS NOT NULL)
SELECT tag, hour, sentiment, count(*) AS n_posts, avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity
FROM tagged GROUP BY tag, hour, sentiment"""

ENRICH_TOPIC_MESSAGES_SQL = f"""
WITH {_VALID}, {q.CURRENT}, keyed AS (SELECT *, partition * 10000000000 + "offset" AS k FROM msg),
  {q.scored('keyed', 'k', 'tweet')}
SELECT m.partition, m."offset", m.id, s.polarity, s.subjectivity, s.sentiment, c.id IS NOT NULL AS in_archive,
       c."user".id AS user_id, c."user".screen_name AS screen_name, c."user".followers_count AS followers_count,
       c.lang, c.place.id AS place_id, c.retweet_count, c.favorite_count
FROM keyed m JOIN scored s USING (k) LEFT JOIN current c ON c.id = m.id"""
