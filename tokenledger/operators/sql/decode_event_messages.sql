-- Topic messages decoded into the eleven typed event fields plus event time.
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
SELECT msg_partition, msg_offset, event_ts, team, user_id, feature, model, provider,
       input_tokens, output_tokens, cost_usd, latency_ms, request_id,
       make_timestamp((event_ts // 1000) * 1000000) AS event_at
FROM decoded
