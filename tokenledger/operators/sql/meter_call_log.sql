-- One priced, attributed event per successful call with a JSON-object reply.
WITH calls AS (
    SELECT DISTINCT call_id, headers, request_body, response_body, status_code, started_at, finished_at
    FROM call_log
),
attributed AS (
    SELECT *,
           coalesce(list_filter(map_entries(headers), lambda e: lower(e.key) = 'x-team')[-1].value, 'unknown') AS team,
           coalesce(list_filter(map_entries(headers), lambda e: lower(e.key) = 'x-user-id')[-1].value, 'unknown') AS user_id,
           coalesce(list_filter(map_entries(headers), lambda e: lower(e.key) = 'x-feature')[-1].value, 'unknown') AS feature,
           list_filter(map_entries(headers), lambda e: lower(e.key) = 'x-model')[-1].value AS model_header,
           CASE WHEN json_valid(request_body) AND json_type(request_body) = 'OBJECT'
                     AND json_type(request_body, '$.model') = 'VARCHAR'
                THEN json_extract_string(request_body, '$.model') END AS requested_model
    FROM calls
),
resolved AS (
    SELECT a.*,
           CASE WHEN p.model IS NOT NULL THEN a.requested_model ELSE 'llama-3.3-70b-versatile' END AS resolved_model
    FROM attributed a LEFT JOIN model_prices p ON p.model = a.requested_model
),
billed AS (
    SELECT *, CASE WHEN model_header IS NOT NULL AND model_header <> '' THEN model_header ELSE resolved_model END AS billed_model
    FROM resolved
),
usage AS (
    SELECT *,
           CASE WHEN json_type(response_body, '$.usage.prompt_tokens') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(response_body, '$.usage.prompt_tokens') AS INTEGER) END AS p_tokens,
           CASE WHEN json_type(response_body, '$.usage.completion_tokens') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(response_body, '$.usage.completion_tokens') AS INTEGER) END AS c_tokens,
           CASE WHEN json_type(response_body, '$.id') = 'VARCHAR' THEN json_extract_string(response_body, '$.id') ELSE '' END AS rid
    FROM billed
    WHERE status_code BETWEEN 200 AND 299
      AND json_valid(response_body) AND json_type(response_body) = 'OBJECT'
),
events AS (
    SELECT call_id, epoch_ms(finished_at) AS event_ts,
       (CASE WHEN (epoch_us(finished_at) - epoch_us(started_at)) % 10 > 5
                  OR ((epoch_us(finished_at) - epoch_us(started_at)) % 10 = 5
                      AND ((epoch_us(finished_at) - epoch_us(started_at)) // 10) % 2 = 1)
             THEN (epoch_us(finished_at) - epoch_us(started_at)) // 10 + 1
             ELSE (epoch_us(finished_at) - epoch_us(started_at)) // 10 END) / 100.0 AS latency_ms,
           team, user_id, feature, billed_model AS model,
           coalesce(p_tokens, 0) AS input_tokens, coalesce(c_tokens, 0) AS output_tokens, rid AS request_id
    FROM usage
)
SELECT e.call_id, e.event_ts, e.team, e.user_id, e.feature, e.model,
       CASE WHEN starts_with(e.model, 'gpt') OR starts_with(e.model, 'o1') THEN 'openai'
            WHEN starts_with(e.model, 'claude') THEN 'anthropic'
            WHEN starts_with(e.model, 'grok') THEN 'xai'
            WHEN starts_with(e.model, 'llama') OR starts_with(e.model, 'mixtral') OR starts_with(e.model, 'gemma') THEN 'groq'
            ELSE 'unknown' END AS provider,
       e.input_tokens, e.output_tokens,
       ((e.input_tokens * coalesce(p.input_rate, 0.00059) + e.output_tokens * coalesce(p.output_rate, 0.00079)) * 0.001)::DOUBLE AS cost_usd,
       e.latency_ms, e.request_id
FROM events e LEFT JOIN model_prices p ON p.model = e.model
