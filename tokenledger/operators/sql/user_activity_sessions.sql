-- Per-user sessions split by more than 30 idle minutes.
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
e AS (SELECT user_id, event_at, feature, cost_usd,
             lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at) AS prev_at
      FROM staged WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev_at IS NULL OR event_at - prev_at > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY event_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM e)
SELECT user_id, min(event_at) AS session_start, max(event_at) AS session_end, count(*) AS calls,
       sum(cost_usd) AS cost_usd, count(DISTINCT feature) AS distinct_features
FROM s GROUP BY user_id, sid
