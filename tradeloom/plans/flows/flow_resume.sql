-- uses: flow_task_plan
SELECT * FROM (
    SELECT source_system_code, extract_id, task_no, step_nm,
           EXISTS (FROM etl_log
                   WHERE extract_id = latest_extracts.extract_id AND step_nm = flow_task_plan.step_nm
                     AND log_type IN (0, 2) AND ended_at IS NOT NULL) AS finished_before
    FROM flow_task_plan
    JOIN latest_extracts USING (source_system_code)
    WHERE runs
)
QUALIFY NOT bool_and(finished_before) OVER (PARTITION BY source_system_code ORDER BY task_no)
