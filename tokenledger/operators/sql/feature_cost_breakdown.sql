-- Cost, calls, latency and share of the team's spend per team and feature.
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
f AS (SELECT team, feature, count(*) AS calls, sum(cost_usd) AS total_cost_usd, avg(latency_ms) AS avg_latency_ms
      FROM staged GROUP BY team, feature),
t AS (SELECT team, sum(cost_usd) AS team_cost FROM staged GROUP BY team)
SELECT f.team, f.feature, f.calls, f.total_cost_usd, f.avg_latency_ms,
       f.total_cost_usd / nullif(t.team_cost, 0) AS share_of_team_cost
FROM f JOIN t ON f.team IS NOT DISTINCT FROM t.team
