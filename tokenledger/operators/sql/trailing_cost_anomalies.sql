-- Hourly cost flagged against the previous week's active hours.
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
),
h AS (SELECT * FROM hourly WHERE team IS NOT NULL AND model IS NOT NULL),
j AS (SELECT h.event_hour, h.team, h.model, h.hourly_cost_usd,
             count(p.hourly_cost_usd) AS prior_hours,
             avg(p.hourly_cost_usd) AS prior_avg,
             stddev_samp(p.hourly_cost_usd) AS prior_stddev
      FROM h LEFT JOIN h p
        ON p.team = h.team AND p.model = h.model
       AND p.event_hour >= h.event_hour - INTERVAL 168 HOUR AND p.event_hour < h.event_hour
      GROUP BY h.event_hour, h.team, h.model, h.hourly_cost_usd)
SELECT *, coalesce(prior_hours >= 6 AND prior_stddev > 0 AND hourly_cost_usd > prior_avg + 2 * prior_stddev, false) AS is_anomaly
FROM j
