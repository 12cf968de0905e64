-- Exact price of each raw event's tokens, with fallback rates for unlisted models.
WITH priced AS (
    SELECT e.id, e.model, e.input_tokens, e.output_tokens, e.cost_usd,
           (e.input_tokens * coalesce(p.input_rate, 0.00059)
            + e.output_tokens * coalesce(p.output_rate, 0.00079)) * 0.001 AS expected,
           CASE WHEN p.model IS NULL THEN 'fallback' ELSE 'listed' END AS rate_source
    FROM inference_events e
    LEFT JOIN model_prices p ON p.model = e.model
    WHERE e.input_tokens IS NOT NULL AND e.output_tokens IS NOT NULL
)
SELECT id, model, input_tokens, output_tokens, round(expected, 8)::DOUBLE AS expected_cost_usd, rate_source
FROM priced
