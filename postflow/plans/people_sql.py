"""Reference SQL (DuckDB) for the jobs in :mod:`postflow.plans.people`."""

from postflow.plans import sql_fragments as q

RESOLVE_MENTIONS_SQL = f"""
WITH {q.CURRENT},
  p AS (SELECT *, {q.platform_time('created_at')} AS moment FROM current WHERE {q.platform_time('created_at')} IS NOT NULL),
  s AS (SELECT lower("user".screen_name) AS handle, moment AS seen_at, id AS seen_id, "user".id AS user_id FROM p
        WHERE "user".screen_name IS NOT NULL AND "user".id IS NOT NULL),
  m AS (SELECT DISTINCT id, moment, unnest({q.mentions('text')}) AS handle FROM p)
SELECT m.id, m.handle, s.user_id, s.seen_at FROM m LEFT JOIN s USING (handle)
QUALIFY row_number() OVER (PARTITION BY m.id, m.handle ORDER BY coalesce(seen_at <= moment, false) DESC,
  CASE WHEN seen_at <= moment THEN seen_at END DESC, seen_at, seen_id DESC) = 1"""

TARGETED_HANDLES_DAILY_SQL = f"""
WITH {q.CURRENT}, {q.scored('current', 'id', 'text')},
  m AS (SELECT DISTINCT id, unnest({q.mentions("regexp_replace(text, '^RT @', 'RT ')")}) AS handle FROM current)
SELECT m.handle, CAST({q.platform_time('c.created_at')} AS DATE) AS day, count(*) AS n_posts,
       count(*) FILTER (WHERE s.sentiment = 'Negative') AS n_negative,
       count(DISTINCT c."user".id) FILTER (WHERE s.sentiment = 'Negative') AS n_negative_authors,
       avg(s.polarity) AS avg_polarity
FROM m JOIN current c USING (id) JOIN scored s USING (id)
WHERE {q.platform_time('c.created_at')} IS NOT NULL AND m.handle IS DISTINCT FROM lower(c."user".screen_name)
GROUP BY 1, 2"""
