-- Completion time and upstream latency of each successful call.
WITH calls AS (SELECT DISTINCT call_id, started_at, finished_at FROM call_log WHERE status_code BETWEEN 200 AND 299)
SELECT call_id,
       epoch_ms(finished_at) AS event_ts,
       (CASE WHEN (epoch_us(finished_at) - epoch_us(started_at)) % 10 > 5
                  OR ((epoch_us(finished_at) - epoch_us(started_at)) % 10 = 5
                      AND ((epoch_us(finished_at) - epoch_us(started_at)) // 10) % 2 = 1)
             THEN (epoch_us(finished_at) - epoch_us(started_at)) // 10 + 1
             ELSE (epoch_us(finished_at) - epoch_us(started_at)) // 10 END) / 100.0 AS latency_ms
FROM calls
