"""DuckDB SQL stating what the class-balance, resampling and split jobs return."""

from leadscope.plans.profiling_sql import PROFILE_FACTS_CTE

# Uniform number in [0, 1) from the first 8 hex digits of a key's MD5.
_U = "(('0x' || substr(md5({key}), 1, 8))::BIGINT / 4294967296.0)"

CLASS_BALANCE_SQL = PROFILE_FACTS_CTE + """
SELECT count(*) AS n, CAST(sum(label) AS BIGINT) AS p,
       floor(count(*) / sum(label)) * 0.5 AS positive_rate, 0.5 AS negative_rate
FROM profiles
"""

_REBALANCED = PROFILE_FACTS_CTE + """,
rates AS (SELECT floor(count(*) / sum(label)) * 0.5 AS pr FROM profiles),
r AS (
  SELECT user_id, metro_id, label, feature_idx,
         CASE WHEN label = 1 THEN (SELECT pr FROM rates) ELSE 0.5 END AS rate,
         """ + _U.format(key="'sample|1|' || user_id || '|' || metro_id") + """ AS u
  FROM profiles
), rebalanced AS (
  SELECT user_id, metro_id, label, feature_idx,
         CAST(floor(rate) + CASE WHEN u < rate - floor(rate) THEN 1 ELSE 0 END AS INTEGER) AS copies
  FROM r
)"""

REBALANCE_CLASSES_SQL = _REBALANCED + "\nSELECT * FROM rebalanced WHERE copies >= 1"

TRAIN_TEST_SPLIT_SQL = _REBALANCED + """
SELECT *, CASE WHEN """ + _U.format(key="'split|1|' || user_id") + """ < 0.8 THEN 'train' ELSE 'test' END AS split
FROM rebalanced WHERE copies >= 1
"""

_RESOLVED = """
SELECT metro_name, CAST(coalesce(min(id) FILTER (WHERE metro = metro_name), min(id)) AS INTEGER) AS metro_id
FROM (SELECT DISTINCT metro_name FROM metros) n
JOIN (SELECT DISTINCT metro, CAST(metro_id AS BIGINT) AS id FROM impressions WHERE regexp_matches(metro_id, '^[0-9]+$')) c
  ON contains(c.metro, n.metro_name)
GROUP BY metro_name
"""

# Holdout rows paired with model 0 and their routable metro model, scored from profile tokens (model set v2).
_PREDICTED_CTE = _REBALANCED.replace(
    "SELECT user_id, metro_id, label, feature_idx,\n         CASE", "SELECT user_id, metro_id, label, feature_idx, segments,\n         CASE"
).replace(
    "SELECT user_id, metro_id, label, feature_idx,\n         CAST(floor(rate)", "SELECT user_id, metro_id, label, feature_idx, segments,\n         CAST(floor(rate)"
) + f""",
test AS (
  SELECT * FROM rebalanced
  WHERE copies >= 1 AND """ + _U.format(key="'split|1|' || user_id") + f""" >= 0.8
), resolved AS ({_RESOLVED}),
routable AS (
  SELECT DISTINCT metro_id AS model_id FROM resolved
  WHERE metro_id IN (SELECT model_id FROM model_weights WHERE version = 'v2')
), pairs AS (
  SELECT user_id, metro_id, label, copies, segments, 0 AS model_id FROM test
  UNION
  SELECT t.user_id, t.metro_id, t.label, t.copies, t.segments, r.model_id FROM test t
  JOIN routable r ON regexp_matches(t.metro_id, '^[0-9]+$') AND TRY_CAST(t.metro_id AS INTEGER) = r.model_id
), m AS (
  SELECT model_id, slot, CAST(segment_id AS VARCHAR) AS token, weight FROM model_weights
  WHERE version = 'v2' AND segment_id NOT IN (SELECT segment_id FROM segment_roles)
), hits AS (
  SELECT p.user_id, p.metro_id, p.model_id, m.slot, max(m.weight) AS weight
  FROM pairs p CROSS JOIN unnest(p.segments) AS u(token)
  JOIN m ON m.model_id = p.model_id AND m.token = u.token
  GROUP BY p.user_id, p.metro_id, p.model_id, m.slot
), s AS (
  SELECT user_id, metro_id, model_id, sum(weight) AS s FROM hits GROUP BY user_id, metro_id, model_id
), predicted AS (
  SELECT CAST(p.model_id AS INTEGER) AS model_id, p.user_id, p.metro_id, p.label, p.copies,
         CASE WHEN 1.0 / (1.0 + exp(-coalesce(s.s, 0.0))) > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM pairs p LEFT JOIN s ON s.user_id = p.user_id AND s.metro_id = p.metro_id AND s.model_id = p.model_id
)"""

PREDICT_CLASS_SQL = _PREDICTED_CTE + "\nSELECT * FROM predicted"

HOLDOUT_ACCURACY_SQL = _PREDICTED_CTE + """
SELECT model_id, CAST(sum(copies) AS BIGINT) AS test_copies,
       sum(CASE WHEN predicted = label THEN copies ELSE 0 END)::DOUBLE / sum(copies) AS accuracy
FROM predicted GROUP BY model_id"""
