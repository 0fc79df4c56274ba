-- uses: flow_route
SELECT source_system_code, CAST(row_number() OVER walk AS INTEGER) AS task_no, flow_id, step_nm,
       if(skip_cd = 'no', sql_else, outcome) AS sql_text,
       sql_text IS NOT NULL AND sql_text <> 'skip' AS runs,
       lag(step_nm) OVER walk AS depends_on
FROM flow_route
JOIN named_steps USING (flow_id, step_nm)
JOIN (SELECT source_system_code, step_id, outcome FROM gate_decisions WHERE gate = 'sql')
    USING (source_system_code, step_id)
WHERE skip_cd IN ('no', 'maybe')
  AND source_system_code IN (SELECT source_system_code FROM flow_route WHERE state = 'finished')
WINDOW walk AS (PARTITION BY source_system_code ORDER BY position)
