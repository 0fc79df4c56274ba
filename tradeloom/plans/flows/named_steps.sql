SELECT * FROM flow_step
WHERE step_nm <> 'fin'
QUALIFY step_id = min(step_id) OVER (PARTITION BY flow_id, step_nm)
