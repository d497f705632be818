"""DuckDB SQL stating what the routing and scoring jobs return."""

from leadscope.plans.profiling_sql import PROFILE_FACTS_CTE, USER_SEGMENT_PROFILES_SQL

# Major-metro names resolved by substring match; exact name first, then lowest id.
RESOLVE_METRO_IDS_SQL = """
WITH cand AS (
  SELECT DISTINCT metro, CAST(metro_id AS BIGINT) AS id FROM impressions WHERE regexp_matches(metro_id, '^[0-9]+$')
), names AS (SELECT DISTINCT metro_name FROM metros),
pairs AS (SELECT metro_name, metro, id FROM names JOIN cand ON contains(metro, metro_name))
SELECT metro_name, CAST(coalesce(min(id) FILTER (WHERE metro = metro_name), min(id)) AS INTEGER) AS metro_id
FROM pairs GROUP BY metro_name
"""


def _routed(version: str) -> str:
    return f"""
WITH resolved AS ({RESOLVE_METRO_IDS_SQL}),
routable AS (
  SELECT DISTINCT metro_id AS model_id FROM resolved
  WHERE metro_id IN (SELECT model_id FROM model_weights WHERE version = '{version}')
), prof AS ({USER_SEGMENT_PROFILES_SQL}),
routed AS (
  SELECT p.user_id, p.metro_id, p.segments, CAST(coalesce(r.model_id, 0) AS INTEGER) AS model_id
  FROM prof p LEFT JOIN routable r
    ON regexp_matches(p.metro_id, '^[0-9]+$') AND TRY_CAST(p.metro_id AS INTEGER) = r.model_id
)"""


def _scored(version: str, routed_cte: str) -> str:
    return routed_cte + f""",
m AS (
  SELECT model_id, slot, CAST(segment_id AS VARCHAR) AS token, weight FROM model_weights
  WHERE version = '{version}' AND segment_id NOT IN (SELECT segment_id FROM segment_roles)
), hits AS (
  SELECT r.user_id, r.metro_id, r.model_id, m.slot, max(m.weight) AS weight
  FROM routed r CROSS JOIN unnest(r.segments) AS u(token)
  JOIN m ON m.model_id = r.model_id AND m.token = u.token
  GROUP BY r.user_id, r.metro_id, r.model_id, m.slot
), s AS (
  SELECT user_id, metro_id, sum(weight) AS s FROM hits GROUP BY user_id, metro_id
), scored AS (
  SELECT r.user_id, r.metro_id, r.model_id, 1.0 / (1.0 + exp(-coalesce(s.s, 0.0))) AS score
  FROM routed r LEFT JOIN s ON s.user_id = r.user_id AND s.metro_id = r.metro_id
)"""


def scored_profiles_sql(version: str = "v2") -> str:
    """CTE chain ending in `scored(user_id, metro_id, model_id, score)` for one model set."""
    return _scored(version, _routed(version))


ROUTE_MODEL_SQL = _routed("v2") + "\nSELECT user_id, metro_id, model_id FROM routed"

SCORE_VISITORS_SQL = scored_profiles_sql("v2") + "\nSELECT user_id, metro_id, model_id, score FROM scored"

PREDICT_PROPENSITY_SQL = _scored(
    "v2",
    f"""
WITH prof AS ({USER_SEGMENT_PROFILES_SQL}),
routed AS (SELECT user_id, metro_id, segments, 0 AS model_id FROM prof)""",
) + "\nSELECT user_id, metro_id, score FROM scored"

LOAD_MODELS_SQL = f"""
WITH resolved AS ({RESOLVE_METRO_IDS_SQL})
SELECT model_id, slot, segment_id, weight FROM model_weights
WHERE version = 'v2' AND (model_id = 0 OR model_id IN (SELECT metro_id FROM resolved))
"""

SCORE_HISTOGRAM_BY_METRO_SQL = scored_profiles_sql("v2") + """
SELECT metro_id, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS profiles FROM scored GROUP BY 1, 2
"""

TOP_PROSPECTS_BY_METRO_SQL = scored_profiles_sql("v2") + """
SELECT metro_id, CAST(row_number() OVER (PARTITION BY metro_id ORDER BY score DESC, user_id) AS INTEGER) AS rank,
       user_id, model_id, score
FROM scored WHERE user_id <> '' QUALIFY rank <= 100
"""

SCORE_VERSION_SHIFT_SQL = (
    "WITH o AS (" + scored_profiles_sql("v1") + " SELECT * FROM scored),\n"
    "n AS (" + scored_profiles_sql("v2") + " SELECT * FROM scored)\n"
    """SELECT o.user_id, o.metro_id, o.model_id AS model_old, o.score AS score_old,
       n.model_id AS model_new, n.score AS score_new, n.score - o.score AS delta
FROM o JOIN n ON o.user_id = n.user_id AND o.metro_id = n.metro_id"""
)

METRO_MODEL_COVERAGE_SQL = PROFILE_FACTS_CTE + f""",
resolved AS ({RESOLVE_METRO_IDS_SQL}),
per AS (SELECT metro_id, count(*) AS profiles, CAST(sum(label) AS BIGINT) AS positives FROM profiles GROUP BY metro_id)
SELECT m.metro_name, r.metro_id,
       coalesce(r.metro_id IN (SELECT model_id FROM model_weights WHERE version = 'v2'), false) AS has_model,
       coalesce(per.profiles, 0) AS profiles, coalesce(per.positives, 0) AS positives
FROM (SELECT DISTINCT metro_name FROM metros) m
LEFT JOIN resolved r ON r.metro_name = m.metro_name
LEFT JOIN per ON per.metro_id = CAST(r.metro_id AS VARCHAR)
"""

SCORE_LIFT_BY_DECILE_SQL = (
    "WITH s AS (" + scored_profiles_sql("v2") + " SELECT * FROM scored),\n"
    "l AS (" + PROFILE_FACTS_CTE + " SELECT user_id, metro_id, label FROM profiles),\n"
    """r AS (
  SELECT s.score, l.label,
         row_number() OVER (ORDER BY s.score DESC, s.user_id, s.metro_id) AS rk, count(*) OVER () AS n
  FROM s JOIN l ON l.user_id = s.user_id AND l.metro_id = s.metro_id
)
SELECT CAST(floor(10 * (rk - 1) / n) + 1 AS INTEGER) AS decile, count(*) AS profiles, CAST(sum(label) AS BIGINT) AS positives,
       sum(label)::DOUBLE / count(*) AS lead_rate, min(score) AS min_score, max(score) AS max_score
FROM r GROUP BY 1"""
)

SCORE_REASONS_SQL = scored_profiles_sql("v2") + """,
named AS (
  SELECT TRY_CAST(trim(segment_id) AS BIGINT) AS segment_id, min(segment_name) AS segment_name FROM segment_catalog
  WHERE NOT contains(segment_id, 'NULL') AND regexp_matches(trim(segment_id), '^[+-]?[0-9]+$') GROUP BY 1
), reasons AS (
  SELECT r.user_id, r.metro_id, r.model_id, m.slot, max(m.weight) AS weight, min(CAST(m.token AS BIGINT)) AS segment_id
  FROM routed r CROSS JOIN unnest(r.segments) AS u(token)
  JOIN m ON m.model_id = r.model_id AND m.token = u.token AND m.weight <> 0
  GROUP BY r.user_id, r.metro_id, r.model_id, m.slot
)
SELECT user_id, metro_id, model_id,
       CAST(row_number() OVER (PARTITION BY user_id, metro_id ORDER BY weight DESC, slot) AS INTEGER) AS rank,
       slot, segment_id, segment_name, weight
FROM reasons LEFT JOIN named USING (segment_id)"""
