-- Raw rows failing the not-null checks on id, team and cost.
SELECT 'id' AS column_name, id FROM inference_events WHERE id IS NULL
UNION ALL
SELECT 'team', id FROM inference_events WHERE team IS NULL
UNION ALL
SELECT 'cost_usd', id FROM inference_events WHERE cost_usd IS NULL
