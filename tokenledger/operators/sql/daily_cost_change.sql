-- Day-over-day cost change per team over a continuous calendar.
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
d AS (SELECT team, event_date, sum(cost_usd) AS cost_usd FROM staged WHERE team IS NOT NULL GROUP BY team, event_date),
cal AS (SELECT team, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS event_date FROM d GROUP BY team),
filled AS (SELECT c.team, c.event_date, coalesce(d.cost_usd, 0.0) AS cost_usd
           FROM cal c LEFT JOIN d ON d.team = c.team AND d.event_date = c.event_date),
lagged AS (SELECT *, lag(cost_usd) OVER (PARTITION BY team ORDER BY event_date) AS prev_cost_usd FROM filled)
SELECT team, event_date, cost_usd, prev_cost_usd,
       (cost_usd - prev_cost_usd) / nullif(prev_cost_usd, 0) * 100 AS change_pct
FROM lagged
