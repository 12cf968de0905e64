-- Running month-to-date spend per team for each active day.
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
d AS (SELECT team, event_date, sum(cost_usd) AS day_cost_usd FROM staged GROUP BY team, event_date)
SELECT team, event_date, day_cost_usd,
       sum(day_cost_usd) OVER (PARTITION BY team, date_trunc('month', event_date) ORDER BY event_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd_cost_usd
FROM d
