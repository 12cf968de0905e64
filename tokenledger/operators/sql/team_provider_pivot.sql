-- Team spend split by vendor.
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
SELECT team,
       coalesce(sum(cost_usd) FILTER (WHERE provider = 'openai'), 0) AS openai_cost_usd,
       coalesce(sum(cost_usd) FILTER (WHERE provider = 'anthropic'), 0) AS anthropic_cost_usd,
       coalesce(sum(cost_usd) FILTER (WHERE provider = 'xai'), 0) AS xai_cost_usd,
       coalesce(sum(cost_usd) FILTER (WHERE provider = 'groq'), 0) AS groq_cost_usd,
       coalesce(sum(cost_usd) FILTER (WHERE provider IS NULL OR provider NOT IN ('openai', 'anthropic', 'xai', 'groq')), 0) AS other_cost_usd,
       sum(cost_usd) AS total_cost_usd
FROM staged GROUP BY team
