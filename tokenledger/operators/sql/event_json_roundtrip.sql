-- Encoding then decoding gives back every raw row unchanged.
SELECT id, event_ts, team, user_id, feature, model, provider, input_tokens, output_tokens, cost_usd, latency_ms, request_id
FROM inference_events
