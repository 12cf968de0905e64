-- Spend per team and ISO week with week-over-week change.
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
w AS (SELECT team, date_trunc('week', event_at) AS week_start, count(*) AS calls, sum(cost_usd) AS cost_usd
      FROM staged GROUP BY team, date_trunc('week', event_at)),
p AS (SELECT w.*, (SELECT min(week_start) FROM w w2 WHERE w2.team IS NOT DISTINCT FROM w.team) AS first_week FROM w)
SELECT p.team, p.week_start, p.calls, p.cost_usd,
       CASE WHEN p.week_start = p.first_week THEN NULL ELSE coalesce(q.cost_usd, 0.0) END AS prev_week_cost_usd,
       (p.cost_usd - q.cost_usd) / nullif(q.cost_usd, 0) * 100 AS change_pct
FROM p LEFT JOIN w q ON q.team IS NOT DISTINCT FROM p.team AND q.week_start = p.week_start - INTERVAL 7 DAY
