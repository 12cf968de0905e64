-- The twelve declared checks with failure counts.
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
daily AS (
    SELECT event_date, team, model, provider,
           count(*) AS call_count,
           sum(cost_usd) AS total_cost_usd,
           sum(cost_usd) / count(*) AS avg_cost_per_call,
           CAST(sum(input_tokens) AS BIGINT) AS total_input_tokens,
           CAST(sum(output_tokens) AS BIGINT) AS total_output_tokens,
           avg(latency_ms) AS avg_latency_ms,
           min(latency_ms) AS min_latency_ms,
           max(latency_ms) AS max_latency_ms,
           count(DISTINCT user_id) AS unique_users,
           count(DISTINCT feature) AS unique_features,
           sum(CASE WHEN latency_ms < 500 THEN cost_usd ELSE 0 END) AS fast_response_cost_usd,
           sum(CASE WHEN latency_ms > 2000 THEN cost_usd ELSE 0 END) AS slow_response_cost_usd
    FROM staged
    GROUP BY event_date, team, model, provider
),
checks AS (
    SELECT 'inference_events' AS relation, 'not_null' AS test, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM inference_events
    UNION ALL SELECT 'inference_events', 'not_null', 'team', count(*) FILTER (WHERE team IS NULL) FROM inference_events
    UNION ALL SELECT 'inference_events', 'not_null', 'cost_usd', count(*) FILTER (WHERE cost_usd IS NULL) FROM inference_events
    UNION ALL SELECT 'inference_events', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM inference_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'stg_inference_events', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM staged
    UNION ALL SELECT 'stg_inference_events', 'not_null', 'team', count(*) FILTER (WHERE team IS NULL) FROM staged
    UNION ALL SELECT 'stg_inference_events', 'not_null', 'cost_usd', count(*) FILTER (WHERE cost_usd IS NULL) FROM staged
    UNION ALL SELECT 'stg_inference_events', 'not_null', 'model', count(*) FILTER (WHERE model IS NULL) FROM staged
    UNION ALL SELECT 'stg_inference_events', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM staged WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'fct_cost_by_team_daily', 'not_null', 'event_date', count(*) FILTER (WHERE event_date IS NULL) FROM daily
    UNION ALL SELECT 'fct_cost_by_team_daily', 'not_null', 'team', count(*) FILTER (WHERE team IS NULL) FROM daily
    UNION ALL SELECT 'fct_cost_by_team_daily', 'not_null', 'total_cost_usd', count(*) FILTER (WHERE total_cost_usd IS NULL) FROM daily
)
SELECT relation, test, column_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error
FROM checks
