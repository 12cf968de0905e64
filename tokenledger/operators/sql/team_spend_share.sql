-- Each team's share and dense rank of each day's spend.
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
d AS (SELECT event_date, team, sum(cost_usd) AS cost_usd FROM staged GROUP BY event_date, team)
SELECT event_date, team, cost_usd,
       cost_usd / nullif(sum(cost_usd) OVER (PARTITION BY event_date), 0) AS day_share,
       CAST(dense_rank() OVER (PARTITION BY event_date ORDER BY cost_usd DESC) AS INTEGER) AS rank_in_day
FROM d
