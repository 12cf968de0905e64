-- Unlisted models priced at fallback rates versus their canonical model's rates.
WITH u AS (
    SELECT e.*, regexp_replace(lower(trim(e.model, ' ')), '-[0-9]{4}-[0-9]{2}-[0-9]{2}$', '') AS canonical_model
    FROM inference_events e LEFT JOIN model_prices p ON p.model = e.model
    WHERE e.model IS NOT NULL AND p.model IS NULL
)
SELECT u.model, u.canonical_model,
       bool_or(c.model IS NOT NULL) AS canonical_listed,
       count(*) AS calls,
       count(*) FILTER (WHERE input_tokens IS NOT NULL AND output_tokens IS NOT NULL) AS priced_calls,
       coalesce(sum(cost_usd), 0) AS recorded_cost_usd,
       coalesce(sum((input_tokens * 0.00059 + output_tokens * 0.00079) * 0.001), 0)::DOUBLE AS fallback_cost_usd,
       CASE WHEN bool_or(c.model IS NOT NULL)
            THEN coalesce(sum((input_tokens * c.input_rate + output_tokens * c.output_rate) * 0.001), 0) END::DOUBLE AS canonical_cost_usd
FROM u LEFT JOIN model_prices c ON c.model = u.canonical_model
GROUP BY u.model, u.canonical_model
