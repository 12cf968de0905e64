-- One-minute cost windows by raw team and model over the raw table.
WITH w AS (
    SELECT make_timestamp(((event_ts // 1000) - (event_ts // 1000) % 60) * 1000000) AS window_start, *
    FROM inference_events WHERE event_ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, team, model,
       count(*) AS call_count, sum(cost_usd) AS total_cost_usd, avg(latency_ms) AS avg_latency_ms,
       CAST(sum(input_tokens) AS BIGINT) AS input_tokens, CAST(sum(output_tokens) AS BIGINT) AS output_tokens,
       CASE WHEN sum(cost_usd) > 0.01 THEN 'HIGH_COST' END AS anomaly_flag
FROM w GROUP BY window_start, team, model
