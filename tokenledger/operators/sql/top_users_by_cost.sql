-- The five costliest users of each team.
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
u AS (SELECT team, user_id, sum(cost_usd) AS total_cost_usd, count(*) AS calls FROM staged GROUP BY team, user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY total_cost_usd DESC, user_id ASC NULLS LAST) AS user_rank FROM u)
SELECT team, CAST(user_rank AS INTEGER) AS user_rank, user_id, total_cost_usd, calls FROM r WHERE user_rank <= 5
