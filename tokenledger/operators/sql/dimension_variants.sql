-- Raw spellings that staging folds together, per dimension.
WITH pairs AS (
    SELECT 'team' AS dimension, team AS raw_value FROM inference_events
    UNION ALL SELECT 'user_id', user_id FROM inference_events
    UNION ALL SELECT 'feature', feature FROM inference_events
    UNION ALL SELECT 'model', model FROM inference_events
    UNION ALL SELECT 'provider', provider FROM inference_events
),
counts AS (
    SELECT dimension, raw_value, lower(trim(raw_value, ' ')) AS normalized, count(*) AS row_count
    FROM pairs WHERE raw_value IS NOT NULL
    GROUP BY dimension, raw_value
)
SELECT dimension, normalized, raw_value, row_count
FROM counts
WHERE (dimension, normalized) IN (
    SELECT dimension, normalized FROM counts GROUP BY dimension, normalized HAVING count(*) >= 2)
