-- The primary system's latest extract, if it passes all checks for a load from the lake.
-- uses: load_checks
SELECT extract_id
FROM load_checks
WHERE source_system_code = 'TOME'
GROUP BY extract_id
HAVING bool_and(if(check_no = 4, EXISTS (FROM landing_lake WHERE src_system_cd = 'TOME'), passes))
