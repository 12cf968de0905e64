-- Logged calls answered with a 2xx status, repeats kept.
SELECT call_id, status_code FROM call_log WHERE status_code BETWEEN 200 AND 299
