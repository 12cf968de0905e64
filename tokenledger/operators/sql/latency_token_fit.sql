-- Least-squares latency per output token per model.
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
f AS (SELECT model, count(*) AS n,
             regr_intercept(latency_ms, output_tokens) AS b0,
             regr_slope(latency_ms, output_tokens) AS b1,
             regr_r2(latency_ms, output_tokens) AS r2,
             var_pop(output_tokens) AS vx, var_pop(latency_ms) AS vy
      FROM staged WHERE output_tokens > 0 AND latency_ms > 0 GROUP BY model)
SELECT model, n,
       CASE WHEN vx <> 0 THEN b0 END AS intercept_ms,
       CASE WHEN vx <> 0 THEN b1 END AS ms_per_token,
       CASE WHEN vx <> 0 AND vy <> 0 THEN r2 END AS r2
FROM f
