-- uses: flow_task_plan
WITH selections AS (
    SELECT source_system_code, flow_route.flow_id,
           coalesce(string_agg(task.step_nm, ',' ORDER BY task_no), '') AS step_list,
           CAST(count(task_no) AS INTEGER) AS task_count
    FROM flow_route
    LEFT JOIN flow_task_plan AS task USING (source_system_code)
    WHERE state = 'finished'
    GROUP BY ALL
)
SELECT flow_id, step_list, task_count, count(*) AS system_count, min(source_system_code) AS first_system
FROM selections
GROUP BY ALL
