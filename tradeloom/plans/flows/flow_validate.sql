-- uses: flow_file_load
SELECT flow_id, min(step_id) AS step_id, 'no_start' AS problem FROM flow_step
WHERE flow_id NOT IN (SELECT flow_id FROM flow_step WHERE step_nm = 'initialcheck')
GROUP BY flow_id
UNION
SELECT flow_id, step_id, 'no_name' FROM flow_step WHERE step_nm IS NULL
UNION
SELECT flow_id, step_id, 'duplicate_name' FROM flow_step AS own
WHERE EXISTS (FROM flow_step WHERE flow_id = own.flow_id AND step_nm = own.step_nm AND step_id < own.step_id)
UNION
SELECT flow_id, step_id, 'bad_skip' FROM flow_step WHERE skip_cd IS NULL OR skip_cd NOT IN ('yes', 'no', 'maybe')
UNION
SELECT flow_id, step_id, 'no_sql' FROM flow_step WHERE skip_cd IN ('no', 'maybe') AND sql_else IS NULL
UNION
SELECT flow_id, step_id, 'unused_gate' FROM flow_step WHERE skip_cd IN ('yes', 'no') AND len(sql_branches) > 0
UNION
SELECT flow_id, step_id, 'missing_target' FROM flow_file_load AS edge
WHERE gate = 'next' AND outcome IS DISTINCT FROM 'fin'
  AND NOT EXISTS (FROM flow_step WHERE flow_id = edge.flow_id AND step_nm = outcome)
UNION
SELECT flow_id, step_id, 'bad_test' FROM flow_file_load
WHERE branch_no > 0 AND (test IS NULL OR test NOT IN ('bool', 'notexist'))
UNION
SELECT flow_id, step_id, 'missing_object' FROM flow_file_load
WHERE branch_no > 0 AND (probe IS NULL OR probe NOT IN ('ready', 'landing_lake', 'landing_direct', 'trade_store'))
