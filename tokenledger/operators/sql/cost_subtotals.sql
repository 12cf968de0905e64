-- Totals for every choice of day, team, vendor and model.
WITH staged AS (
    SELECT lower(trim(team, ' ')) AS team, lower(trim(user_id, ' ')) AS user_id, lower(trim(feature, ' ')) AS feature,
           lower(trim(model, ' ')) AS model, lower(trim(provider, ' ')) AS provider, coalesce(cost_usd, 0.0) AS cost_usd,
           make_timestamp(((event_ts // 1000) - (event_ts // 1000) % 86400) * 1000000) AS event_date
    FROM inference_events
    WHERE event_ts IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(event_date) = 0 THEN 'event_date' END, CASE WHEN grouping(team) = 0 THEN 'team' END,
                      CASE WHEN grouping(provider) = 0 THEN 'provider' END, CASE WHEN grouping(model) = 0 THEN 'model' END) AS grouped_by,
       event_date, team, provider, model,
       count(*) AS calls, sum(cost_usd) AS total_cost_usd, count(DISTINCT user_id) AS unique_users
FROM staged
GROUP BY CUBE (event_date, team, provider, model)
