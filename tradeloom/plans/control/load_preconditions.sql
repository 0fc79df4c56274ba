-- uses: load_checks
SELECT source_system_code, extract_id,
       coalesce(string_agg(CAST(check_no AS VARCHAR), ',' ORDER BY check_no) FILTER (NOT passes), '') AS failed_checks,
       coalesce(arg_min(error_code, check_no) FILTER (NOT passes), 0) AS error_code,
       bool_and(passes) AS may_load
FROM load_checks
GROUP BY source_system_code, extract_id
