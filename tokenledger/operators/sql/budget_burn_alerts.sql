-- First day on which month-to-date spend passes 80% and 100% of a team's monthly budget.
WITH daily AS (
    SELECT lower(trim(team, ' ')) AS team,
           CAST(make_timestamp((event_ts // 1000) * 1000000) AS DATE) AS day,
           sum(coalesce(cost_usd, 0)) AS cost
    FROM inference_events WHERE event_ts IS NOT NULL GROUP BY ALL
),
spend AS (
    SELECT team, day, CAST(date_trunc('month', day) AS DATE) AS month,
           sum(cost) OVER (PARTITION BY team, date_trunc('month', day) ORDER BY day) AS mtd
    FROM daily
),
budget AS (
    SELECT lower(trim(team, ' ')) AS team, CAST(date_trunc('month', month) AS DATE) AS month,
           CAST(sum(budget_usd) AS DOUBLE) AS budget
    FROM budgets GROUP BY ALL
),
levels AS (SELECT unnest([0.8, 1.0]::DOUBLE[]) AS level)
SELECT team, month, level, min(day) AS alert_date, arg_min(mtd, day) AS mtd_cost_usd, min(budget) AS budget_usd
FROM spend JOIN budget USING (team, month) CROSS JOIN levels
WHERE mtd > level * budget
GROUP BY team, month, level
