-- Raw events whose cost, rounded to 8 decimals, differs from the price of their tokens.
WITH priced AS (
    SELECT e.id, e.model, e.input_tokens, e.output_tokens, e.cost_usd,
           (e.input_tokens * coalesce(p.input_rate, 0.00059)
            + e.output_tokens * coalesce(p.output_rate, 0.00079)) * 0.001 AS expected,
           CASE WHEN p.model IS NULL THEN 'fallback' ELSE 'listed' END AS rate_source
    FROM inference_events e
    LEFT JOIN model_prices p ON p.model = e.model
    WHERE e.input_tokens IS NOT NULL AND e.output_tokens IS NOT NULL
),
audited AS (
    SELECT id, model, cost_usd, round(expected, 8) AS expected,
           round(CAST(CAST(cost_usd AS VARCHAR) AS DECIMAL(38, 18)), 8) AS recorded
    FROM priced
    WHERE cost_usd IS NOT NULL
)
SELECT id, model, cost_usd, expected::DOUBLE AS expected_cost_usd, (recorded - expected)::DOUBLE AS difference_usd
FROM audited
WHERE recorded <> expected
