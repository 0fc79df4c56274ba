WITH gates AS (
    SELECT *, 'sql' AS gate, sql_branches AS branches, sql_else AS otherwise FROM flow_step
    UNION ALL
    SELECT *, 'next', next_branches, next_else FROM flow_step
)
SELECT flow_id, step_id, step_nm, skip_cd, gate, CAST(generate_subscripts(branches, 1) AS INTEGER) AS branch_no,
       unnest(branches, recursive := true)
FROM gates
UNION ALL
SELECT flow_id, step_id, step_nm, skip_cd, gate, 0, NULL, NULL, NULL, otherwise FROM gates
