-- Nearest-rank p50, p90 and p99 of positive latencies per model.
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
),
r AS (SELECT model, latency_ms,
             row_number() OVER (PARTITION BY model ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY model) AS n
      FROM staged WHERE latency_ms > 0)
SELECT model, max(n) AS calls,
       min(latency_ms) FILTER (WHERE rn * 100 >= n * 50) AS p50,
       min(latency_ms) FILTER (WHERE rn * 100 >= n * 90) AS p90,
       min(latency_ms) FILTER (WHERE rn * 100 >= n * 99) AS p99
FROM r GROUP BY model
