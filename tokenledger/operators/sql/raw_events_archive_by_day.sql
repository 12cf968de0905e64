-- Rows per UTC event-date partition of the archive.
SELECT CAST(to_timestamp((event_ts // 86400000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS row_count
FROM inference_events GROUP BY 1
