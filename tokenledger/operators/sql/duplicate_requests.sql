-- Groups of raw rows equal in every column but id.
SELECT min(id) AS first_id, count(*) AS copies, request_id
FROM inference_events
GROUP BY event_ts, team, user_id, feature, model, provider, input_tokens, output_tokens, cost_usd, latency_ms, request_id
HAVING count(*) > 1
