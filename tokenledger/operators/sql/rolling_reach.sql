-- Distinct users of each team in the 1, 7 and 28 days up to every day.
WITH staged AS (
    SELECT lower(trim(team, ' ')) AS team, lower(trim(user_id, ' ')) AS user_id, lower(trim(feature, ' ')) AS feature,
           lower(trim(model, ' ')) AS model, lower(trim(provider, ' ')) AS provider, coalesce(cost_usd, 0.0) AS cost_usd,
           make_timestamp(((event_ts // 1000) - (event_ts // 1000) % 86400) * 1000000) AS event_date
    FROM inference_events
    WHERE event_ts IS NOT NULL
),
calendar AS (
    SELECT team, unnest(generate_series(min(event_date), (SELECT max(event_date) FROM staged), INTERVAL 1 DAY)) AS event_date
    FROM staged GROUP BY team
)
SELECT c.team, c.event_date,
       count(DISTINCT s.user_id) FILTER (WHERE s.event_date = c.event_date) AS users_1d,
       count(DISTINCT s.user_id) FILTER (WHERE s.event_date > c.event_date - INTERVAL 7 DAY) AS users_7d,
       count(DISTINCT s.user_id) AS users_28d
FROM calendar c
LEFT JOIN staged s ON s.team IS NOT DISTINCT FROM c.team AND s.event_date <= c.event_date AND s.event_date > c.event_date - INTERVAL 28 DAY
GROUP BY c.team, c.event_date
