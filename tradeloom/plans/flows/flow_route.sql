-- uses: gate_decisions, named_steps
WITH RECURSIVE moves AS (
    SELECT source_system_code, step_nm, outcome
    FROM gate_decisions
    SEMI JOIN named_steps USING (step_id)
    WHERE gate = 'next'
), walks AS (
    SELECT source_system_code, flow_id, 'initialcheck' AS step_nm, CAST([] AS VARCHAR[]) AS earlier FROM latest_extracts
    UNION ALL
    SELECT source_system_code, flow_id, outcome, list_append(earlier, step_nm)
    FROM walks
    JOIN moves USING (source_system_code, step_nm)
    WHERE NOT list_contains(earlier, step_nm)
)
SELECT source_system_code, flow_id, CAST(len(earlier) + 1 AS INTEGER) AS position, step_nm,
       CASE WHEN step_nm = 'fin' THEN 'finished'
            WHEN moves.step_nm IS NULL THEN 'missing'
            WHEN list_contains(earlier, step_nm) THEN 'cycle'
            ELSE 'visited' END AS state
FROM walks
LEFT JOIN moves USING (source_system_code, step_nm)
