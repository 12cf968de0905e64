-- Mean, sample standard deviation and maximum of hourly cost per team and model.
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
hourly AS (
    SELECT event_hour, team, model,
           count(*) AS call_count,
           sum(cost_usd) AS hourly_cost_usd,
           avg(latency_ms) AS avg_latency_ms
    FROM staged
    GROUP BY event_hour, team, model
)
SELECT team, model,
       avg(hourly_cost_usd) AS avg_hourly_cost,
       stddev_samp(hourly_cost_usd) AS stddev_hourly_cost,
       max(hourly_cost_usd) AS max_hourly_cost
FROM hourly
GROUP BY team, model
