"""Reference SQL (DuckDB) for the tracking-rule jobs in :mod:`postflow.plans.tracking`."""

from postflow.functions.text import NOT_WS, WS
from postflow.plans import sql_fragments as q

# Rule terms and the post tokens each term accepts.
_RULE_TERMS = f"""
  rt0 AS (SELECT rule_id, match_mode, lang AS rlang, geo_lat, geo_lon, radius_km, max_results, active,
            list_distinct(regexp_split_to_array(lower(regexp_replace(value, {q.lit(f'^[{WS}]+|[{WS}]+$')}, '', 'g')),
                                                {q.lit(f'[{WS}]+')})) AS terms
          FROM track_rules),
  rt AS (SELECT rule_id, match_mode, len(terms) AS n_terms, unnest(terms) AS term FROM rt0),
  rk AS (SELECT *, unnest(CASE WHEN starts_with(term, '#') THEN [term] ELSE [term, '#' || term] END) AS key FROM rt)"""

_TOKENS = f"""
  pt AS (SELECT DISTINCT id, unnest({q.track_tokens('text')}) AS key FROM current),
  tm AS (SELECT DISTINCT pt.id, rk.rule_id, rk.term, rk.n_terms, rk.match_mode FROM pt JOIN rk USING (key)),
  m AS (SELECT id, rule_id FROM tm GROUP BY id, rule_id, n_terms, match_mode
        HAVING (match_mode = 'any' AND count(*) >= 1) OR (match_mode = 'all' AND count(*) >= n_terms))"""

_CONDITIONS = """
  mc AS (SELECT m.id, m.rule_id, c.created_at, c."user".id AS user_id, r.max_results FROM m
         JOIN current c USING (id) JOIN rt0 r USING (rule_id)
         WHERE (r.rlang IS NULL OR r.rlang = c.lang)
           AND (r.geo_lat IS NULL OR coalesce(2 * 6371.0088 * asin(least(1.0, sqrt(
                 pow(sin((radians(c.place.bounding_box.coordinates[1][1][2]) - radians(r.geo_lat)) / 2), 2)
                 + cos(radians(r.geo_lat)) * cos(radians(c.place.bounding_box.coordinates[1][1][2]))
                   * pow(sin((radians(c.place.bounding_box.coordinates[1][1][1]) - radians(r.geo_lon)) / 2), 2))))
                 <= r.radius_km, false)))"""

TRACK_FILTER_POSTS_SQL = f"""
WITH {q.CURRENT}, {_RULE_TERMS.replace('FROM track_rules', 'FROM track_rules WHERE active')}, {_TOKENS}, {_CONDITIONS},
  ranked AS (SELECT *, row_number() OVER (PARTITION BY rule_id
                 ORDER BY {q.platform_time('created_at')} DESC NULLS LAST, id DESC) AS rn FROM mc)
SELECT rule_id, id FROM ranked WHERE max_results IS NULL OR rn <= max_results"""

RULE_MATCH_COUNTS_SQL = f"""
WITH {q.CURRENT}, {_RULE_TERMS}, {_TOKENS}, {_CONDITIONS},
  g AS (SELECT rule_id, count(*) AS n, count(DISTINCT user_id) AS a, max({q.platform_time('created_at')}) AS newest
        FROM mc GROUP BY rule_id)
SELECT r.rule_id, r.active, coalesce(g.n, 0) AS n_posts, coalesce(g.a, 0) AS n_authors, g.newest
FROM track_rules r LEFT JOIN g USING (rule_id)"""

RULE_LANGUAGE_GRID_SQL = f"""
WITH {q.CURRENT}, {_RULE_TERMS.replace('FROM track_rules', 'FROM track_rules WHERE active')}, {_TOKENS},
  langs AS (SELECT DISTINCT lang FROM current WHERE lang IS NOT NULL),
  grid AS (SELECT r.rule_id, l.lang FROM (SELECT DISTINCT rule_id FROM rt0) r CROSS JOIN langs l),
  c AS (SELECT m.rule_id, cur.lang, count(*) AS n FROM m JOIN current cur USING (id) GROUP BY 1, 2)
SELECT grid.rule_id, grid.lang, coalesce(c.n, 0) AS n_posts FROM grid LEFT JOIN c USING (rule_id, lang)"""


RULE_FIRST_MATCH_LATENCY_SQL = f"""
WITH {q.CURRENT}, {_RULE_TERMS}, {_TOKENS}, {_CONDITIONS},
  t AS (SELECT mc.rule_id, c.lang, mc.id, {q.platform_time('mc.created_at')} AS moment, {q.utc('r.created_at')} AS added
        FROM mc JOIN current c USING (id) JOIN track_rules r USING (rule_id))
SELECT rule_id, lang, id AS first_id, moment AS first_at,
       CAST(trunc((epoch_us(moment) - epoch_us(added)) / 1000000) AS BIGINT) AS delay_seconds
FROM t WHERE moment >= added QUALIFY row_number() OVER (PARTITION BY rule_id, lang ORDER BY moment, id) = 1"""

_NO_LINKS = f"regexp_replace(text, {q.lit(f'http{NOT_WS}+')}, '', 'g')"

SUGGEST_RULE_TERMS_SQL = f"""
WITH {q.CURRENT}, {_RULE_TERMS.replace('FROM track_rules', 'FROM track_rules WHERE active')}, {_TOKENS}, {_CONDITIONS},
  -- With every post as a match of every rule, the conditions that remain make it eligible.
  {_CONDITIONS.replace('mc AS', 'eligible AS').replace('FROM m', 'FROM (SELECT id, rule_id FROM current, rt0 WHERE text IS NOT NULL) m')},
  w AS (SELECT DISTINCT id, unnest({q.track_tokens(_NO_LINKS)}) AS term FROM current),
  e AS (SELECT e.rule_id, e.id, mc.id IS NOT NULL AS hit FROM eligible e LEFT JOIN mc USING (rule_id, id)),
  n AS (SELECT rule_id, count(*) AS n, count(*) FILTER (WHERE hit) AS m FROM e GROUP BY rule_id),
  c AS (SELECT e.rule_id, w.term, count(*) FILTER (WHERE hit) AS n_matched, count(*) FILTER (WHERE NOT hit) AS n_new
        FROM e JOIN w USING (id) GROUP BY ALL)
SELECT c.rule_id, c.term, n_matched, n_new, (n_matched / n.m) / ((n_matched + n_new) / n.n) AS lift
FROM c JOIN n USING (rule_id)
WHERE n_matched > 0 AND term NOT IN (SELECT lower(word) FROM stop_words)
  AND NOT EXISTS (SELECT 1 FROM rk WHERE rk.rule_id = c.rule_id AND rk.key = c.term)"""
