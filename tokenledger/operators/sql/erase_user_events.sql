-- Rows of the default service account, and all others, on each UTC day that has any of them.
SELECT CAST(make_timestamp((event_ts // 86400000) * 86400000000) AS DATE) AS event_date,
       count(*) FILTER (WHERE lower(trim(user_id, ' ')) = 'svc-eval-runner') AS erased_rows,
       count(*) FILTER (WHERE lower(trim(user_id, ' ')) IS DISTINCT FROM 'svc-eval-runner') AS kept_rows
FROM inference_events
GROUP BY 1
HAVING erased_rows > 0
