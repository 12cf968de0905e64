-- Request ids held by more than one raw row.
SELECT CAST(request_id AS VARCHAR) AS unique_field, count(*) AS n_records
FROM inference_events
WHERE request_id IS NOT NULL
GROUP BY request_id
HAVING count(*) > 1
