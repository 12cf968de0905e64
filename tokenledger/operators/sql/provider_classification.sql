-- Vendor of every distinct raw model name by case-sensitive prefix.
SELECT model,
       CASE WHEN starts_with(model, 'gpt') OR starts_with(model, 'o1') THEN 'openai'
            WHEN starts_with(model, 'claude') THEN 'anthropic'
            WHEN starts_with(model, 'grok') THEN 'xai'
            WHEN starts_with(model, 'llama') OR starts_with(model, 'mixtral') OR starts_with(model, 'gemma') THEN 'groq'
            ELSE 'unknown' END AS provider_class,
       count(*) AS calls
FROM inference_events
WHERE model IS NOT NULL
GROUP BY model
