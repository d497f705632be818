"""DuckDB SQL stating what the model-set jobs return."""

CLEAN_CATALOG = """
SELECT DISTINCT slot, CAST(trim(segment_id) AS BIGINT) AS segment_id, segment_name FROM segment_catalog
WHERE NOT contains(segment_id, 'NULL') AND regexp_matches(trim(segment_id), '^[+-]?[0-9]+$')
"""

NAME_COEFFICIENTS_SQL = f"""
WITH clean AS ({CLEAN_CATALOG}),
sw AS (SELECT model_id, slot, max(weight) AS weight FROM model_weights WHERE version = 'v2' GROUP BY model_id, slot)
SELECT sw.model_id, c.slot, c.segment_id, c.segment_name, sw.weight
FROM sw JOIN clean c ON c.slot = sw.slot WHERE sw.weight <> 0
"""

TOP_SEGMENTS_SQL = f"""
WITH named AS ({NAME_COEFFICIENTS_SQL})
SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY weight DESC, slot, segment_id, segment_name) AS INTEGER) AS rank,
       slot, segment_id, segment_name, weight
FROM named QUALIFY rank <= 15
"""

MODEL_SPARSITY_SQL = """
WITH s AS (SELECT version, model_id, slot, max(weight) AS w FROM model_weights GROUP BY ALL),
l AS (SELECT version, model_id, sum(abs(w)) AS l1_norm FROM s GROUP BY ALL)
SELECT m.version, m.model_id, count(*) AS n_rows, count(*) FILTER (WHERE weight <> 0) AS nonzero,
       any_value(l.l1_norm) AS l1_norm, max(weight) AS max_weight, min(weight) AS min_weight
FROM model_weights m JOIN l ON l.version = m.version AND l.model_id = m.model_id
GROUP BY m.version, m.model_id
"""

MODEL_VERSION_DIFF_SQL = """
WITH o AS (SELECT model_id, segment_id, weight AS wo FROM model_weights WHERE version = 'v1'),
n AS (SELECT model_id, segment_id, weight AS wn FROM model_weights WHERE version = 'v2'),
p AS (SELECT coalesce(o.model_id, n.model_id) AS model_id, wo, wn FROM o FULL OUTER JOIN n ON o.model_id = n.model_id AND o.segment_id = n.segment_id)
SELECT model_id, bool_or(wo IS NOT NULL) AS in_old, bool_or(wn IS NOT NULL) AS in_new,
       count(*) FILTER (WHERE wo IS NOT NULL AND wn IS NOT NULL) AS shared_ids,
       count(*) FILTER (WHERE wo IS NOT NULL AND wn IS NOT NULL AND wo <> wn) AS changed,
       coalesce(sum(abs(wn - wo)) FILTER (WHERE wo IS NOT NULL AND wn IS NOT NULL), 0.0) AS l1_distance
FROM p GROUP BY model_id
"""

CATALOG_MODEL_DRIFT_SQL = f"""
WITH clean AS ({CLEAN_CATALOG}),
idx AS (SELECT segment_id, max(slot) AS slot FROM clean GROUP BY segment_id),
v AS (SELECT DISTINCT version FROM model_weights),
st AS (SELECT version, segment_id, min(slot) AS stored_slot FROM model_weights GROUP BY version, segment_id),
keys AS (SELECT version, segment_id FROM st UNION SELECT v.version, idx.segment_id FROM v, idx)
SELECT k.version, k.segment_id, st.stored_slot, idx.slot AS current_slot,
       CASE WHEN st.stored_slot IS NULL THEN 'new' WHEN idx.slot IS NULL THEN 'dropped'
            WHEN st.stored_slot = idx.slot THEN 'same' ELSE 'moved' END AS status
FROM keys k LEFT JOIN st ON st.version = k.version AND st.segment_id = k.segment_id
LEFT JOIN idx ON idx.segment_id = k.segment_id
"""

PUBLISH_MODEL_SET_SQL = """
SELECT model_id, version, slot, segment_id, weight, trained_at FROM model_weights WHERE version = 'v2'
UNION ALL
SELECT model_id, version, slot, segment_id, weight, trained_at FROM model_weights
WHERE version = 'v1' AND model_id NOT IN (SELECT model_id FROM model_weights WHERE version = 'v2')
"""
