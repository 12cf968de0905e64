-- The price list with each model's vendor.
SELECT model, input_rate, output_rate,
       CASE WHEN starts_with(model, 'gpt') OR starts_with(model, 'o1') THEN 'openai'
            WHEN starts_with(model, 'claude') THEN 'anthropic'
            WHEN starts_with(model, 'grok') THEN 'xai'
            WHEN starts_with(model, 'llama') OR starts_with(model, 'mixtral') OR starts_with(model, 'gemma') THEN 'groq'
            ELSE 'unknown' END AS provider
FROM model_prices
