-- Calls and cost by ISO day of week and UTC hour of day.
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
SELECT CAST(isodow(event_at) AS INTEGER) AS day_of_week, CAST(hour(event_at) AS INTEGER) AS hour_of_day,
       count(*) AS calls, sum(cost_usd) AS total_cost_usd, count(DISTINCT event_date) AS active_days,
       count(*) / count(DISTINCT event_date)::DOUBLE AS avg_calls_per_active_day
FROM staged GROUP BY 1, 2
