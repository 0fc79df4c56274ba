SELECT *, count(*) FILTER (status = 'Y') OVER (PARTITION BY source_system_code) AS ready_count
FROM etl_control
WHERE source_system_code IS NOT NULL
QUALIFY extract_id = max(extract_id) OVER (PARTITION BY source_system_code)
