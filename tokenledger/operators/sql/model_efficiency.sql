-- Totals, cost per 1,000 output tokens, throughput and adoption per model and provider.
WITH staged AS (
    SELECT id,
           make_timestamp((event_ts // 1000) * 1000000) AS event_at,
           lower(trim(team, ' ')) AS team,
           lower(trim(user_id, ' ')) AS user_id,
           lower(trim(feature, ' ')) AS feature,
           lower(trim(model, ' ')) AS model,
           lower(trim(provider, ' ')) AS provider,
           coalesce(input_tokens, 0) AS input_tokens,
           coalesce(output_tokens, 0) AS output_tokens,
           coalesce(cost_usd, 0.0) AS cost_usd,
           coalesce(latency_ms, 0.0) AS latency_ms,
           request_id,
           make_timestamp(((event_ts // 1000) - (event_ts // 1000) % 3600) * 1000000) AS event_hour,
           make_timestamp(((event_ts // 1000) - (event_ts // 1000) % 86400) * 1000000) AS event_date
    FROM inference_events
    WHERE event_ts IS NOT NULL
)
SELECT model, provider,
       count(*) AS total_calls,
       sum(cost_usd) AS total_cost_usd,
       sum(cost_usd) / count(*) AS avg_cost_per_call,
       avg(latency_ms) AS avg_latency_ms,
       CAST(sum(output_tokens) AS BIGINT) AS total_output_tokens,
       round(CAST(CAST(sum(cost_usd) / nullif(sum(output_tokens), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 6)::DOUBLE AS cost_per_1k_output_tokens,
       round(CAST(CAST(avg(output_tokens) / nullif(avg(latency_ms), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS tokens_per_second,
       count(DISTINCT team) AS teams_using_model
FROM staged
GROUP BY model, provider
