-- Each team and feature's tokens at the rates of every listed model.
WITH used AS (
    SELECT lower(trim(team, ' ')) AS team, lower(trim(feature, ' ')) AS feature, count(*) AS calls, sum(cost_usd) AS current_cost_usd,
           sum(input_tokens) AS input, sum(output_tokens) AS output
    FROM inference_events
    WHERE event_ts IS NOT NULL AND input_tokens IS NOT NULL AND output_tokens IS NOT NULL AND cost_usd IS NOT NULL
    GROUP BY 1, 2
),
offers AS (
    SELECT team, feature, model AS alternative_model, calls, current_cost_usd,
           input / 1000.0 * CAST(input_rate AS DOUBLE) + output / 1000.0 * CAST(output_rate AS DOUBLE) AS alternative_cost_usd
    FROM used CROSS JOIN model_prices
)
SELECT *, CASE WHEN current_cost_usd <> 0 THEN alternative_cost_usd / current_cost_usd END AS cost_ratio
FROM offers
