-- Own spend of each team a month, plus its share of unattributed spend; replayed rows count once.
WITH events AS (SELECT DISTINCT * EXCLUDE (id) FROM inference_events WHERE event_ts IS NOT NULL),
spend AS (
    SELECT CAST(date_trunc('month', make_timestamp((event_ts // 1000) * 1000000)) AS DATE) AS month,
           lower(trim(team, ' ')) AS team, count(*) AS calls, sum(coalesce(cost_usd, 0)) AS cost
    FROM events GROUP BY ALL
),
totals AS (
    SELECT month, coalesce(sum(cost) FILTER (coalesce(team, '') IN ('', 'unknown')), 0) AS unnamed,
           sum(cost) FILTER (coalesce(team, '') NOT IN ('', 'unknown')) AS named
    FROM spend GROUP BY month
)
SELECT month, team, calls, cost AS direct_cost_usd,
       unnamed * cost / nullif(named, 0) AS shared_cost_usd,
       cost + unnamed * cost / nullif(named, 0) AS charge_usd
FROM spend JOIN totals USING (month)
WHERE coalesce(team, '') NOT IN ('', 'unknown')
