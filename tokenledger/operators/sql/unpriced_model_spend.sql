-- Spend on models missing from the price list.
SELECT e.model,
       lower(trim(e.model, ' ')) AS normalized_model,
       bool_or(p2.model IS NOT NULL) AS listed_after_normalizing,
       count(*) AS calls,
       coalesce(sum(e.cost_usd), 0) AS cost_usd
FROM inference_events e
LEFT JOIN model_prices p ON p.model = e.model
LEFT JOIN model_prices p2 ON p2.model = lower(trim(e.model, ' '))
WHERE e.model IS NOT NULL AND p.model IS NULL
GROUP BY e.model
