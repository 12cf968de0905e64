-- Raw rows with sink replays removed, keeping the smallest id.
SELECT min(id) AS id, event_ts, team, user_id, feature, model, provider, input_tokens, output_tokens, cost_usd, latency_ms, request_id
FROM inference_events
GROUP BY event_ts, team, user_id, feature, model, provider, input_tokens, output_tokens, cost_usd, latency_ms, request_id
