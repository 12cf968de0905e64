-- Per field: JSON-object messages missing it, holding null, or holding a mistyped value.
WITH msgs AS (
    SELECT msg_partition, msg_offset, msg_ts, decode(value) AS t
    FROM event_messages
),
objs AS (
    SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
    FROM msgs
),
decoded AS (
    SELECT msg_partition, msg_offset, msg_ts, t, j,
           CASE WHEN json_type(j, '$.event_ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_ts') AS BIGINT) END AS event_ts,
           CASE WHEN json_type(j, '$.team') = 'VARCHAR' THEN json_extract_string(j, '$.team') END AS team,
           CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
           CASE WHEN json_type(j, '$.feature') = 'VARCHAR' THEN json_extract_string(j, '$.feature') END AS feature,
           CASE WHEN json_type(j, '$.model') = 'VARCHAR' THEN json_extract_string(j, '$.model') END AS model,
           CASE WHEN json_type(j, '$.provider') = 'VARCHAR' THEN json_extract_string(j, '$.provider') END AS provider,
           CASE WHEN json_type(j, '$.input_tokens') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.input_tokens') AS INTEGER) END AS input_tokens,
           CASE WHEN json_type(j, '$.output_tokens') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.output_tokens') AS INTEGER) END AS output_tokens,
           CASE WHEN json_type(j, '$.cost_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.cost_usd') AS DOUBLE) END AS cost_usd,
           CASE WHEN json_type(j, '$.latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.latency_ms') AS DOUBLE) END AS latency_ms,
           CASE WHEN json_type(j, '$.request_id') = 'VARCHAR' THEN json_extract_string(j, '$.request_id') END AS request_id
    FROM objs
)
SELECT 'event_ts' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.event_ts')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.event_ts') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.event_ts') AND json_type(j, '$.event_ts') <> 'NULL' AND event_ts IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
UNION ALL
SELECT 'team' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.team')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.team') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.team') AND json_type(j, '$.team') <> 'NULL' AND team IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
UNION ALL
SELECT 'user_id' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.user_id')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.user_id') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.user_id') AND json_type(j, '$.user_id') <> 'NULL' AND user_id IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
UNION ALL
SELECT 'feature' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.feature')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.feature') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.feature') AND json_type(j, '$.feature') <> 'NULL' AND feature IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
UNION ALL
SELECT 'model' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.model')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.model') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.model') AND json_type(j, '$.model') <> 'NULL' AND model IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
UNION ALL
SELECT 'provider' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.provider')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.provider') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.provider') AND json_type(j, '$.provider') <> 'NULL' AND provider IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
UNION ALL
SELECT 'input_tokens' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.input_tokens')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.input_tokens') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.input_tokens') AND json_type(j, '$.input_tokens') <> 'NULL' AND input_tokens IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
UNION ALL
SELECT 'output_tokens' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.output_tokens')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.output_tokens') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.output_tokens') AND json_type(j, '$.output_tokens') <> 'NULL' AND output_tokens IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
UNION ALL
SELECT 'cost_usd' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.cost_usd')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.cost_usd') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.cost_usd') AND json_type(j, '$.cost_usd') <> 'NULL' AND cost_usd IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
UNION ALL
SELECT 'latency_ms' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.latency_ms')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.latency_ms') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.latency_ms') AND json_type(j, '$.latency_ms') <> 'NULL' AND latency_ms IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
UNION ALL
SELECT 'request_id' AS field,
       count(*) FILTER (WHERE NOT json_exists(j, '$.request_id')) AS missing,
       count(*) FILTER (WHERE json_type(j, '$.request_id') = 'NULL') AS explicit_null,
       count(*) FILTER (WHERE json_exists(j, '$.request_id') AND json_type(j, '$.request_id') <> 'NULL' AND request_id IS NULL) AS mistyped
FROM decoded WHERE j IS NOT NULL
