-- Calls and spend on fast (< 500 ms), middling and slow (> 2000 ms) calls.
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
       count(*) FILTER (WHERE latency_ms < 500) AS fast_calls,
       count(*) FILTER (WHERE latency_ms > 2000) AS slow_calls,
       sum(CASE WHEN latency_ms < 500 THEN cost_usd ELSE 0 END) AS fast_cost_usd,
       sum(CASE WHEN latency_ms >= 500 AND latency_ms <= 2000 THEN cost_usd ELSE 0 END) AS mid_cost_usd,
       sum(CASE WHEN latency_ms > 2000 THEN cost_usd ELSE 0 END) AS slow_cost_usd
FROM staged
GROUP BY model, provider
