-- Successful calls per resolved and billed model pair.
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
)
SELECT resolved_model, billed_model, billed_model <> resolved_model AS overridden, count(*) AS calls
FROM billed
WHERE status_code BETWEEN 200 AND 299
GROUP BY resolved_model, billed_model
