-- Daily calls per model slower than a 10-second objective.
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
SELECT event_date, model, provider,
       count(*) AS calls,
       count(*) FILTER (WHERE latency_ms > 10000) AS breaches,
       count(*) FILTER (WHERE latency_ms > 10000) / count(*)::DOUBLE AS breach_share,
       sum(CASE WHEN latency_ms > 10000 THEN cost_usd ELSE 0 END) AS breach_cost_usd,
       max(latency_ms) AS max_latency_ms
FROM staged WHERE latency_ms > 0
GROUP BY event_date, model, provider
