-- uses: latest_extracts
SELECT source_system_code, extract_id, ready_count,
       CASE WHEN ready_count = 0 THEN 'idle'
            WHEN status IS DISTINCT FROM 'Y' THEN 'latest_not_ready'
            WHEN ready_count > 1 THEN 'several_ready'
            ELSE 'admitted' END AS verdict,
       CASE verdict WHEN 'latest_not_ready' THEN -10 WHEN 'several_ready' THEN -20 ELSE 0 END AS error_code,
       replace(
           CASE verdict
               WHEN 'latest_not_ready' THEN $$Execution rejected. Last record in ETL_CONTROL_TABLE table for SOURCE_SYSTEM_CODE = '%s' must be with STATUS = 'Y'.$$
               WHEN 'several_ready' THEN $$Execution rejected. Only one record must exists in ETL_CONTROL_TABLE table with STATUS = 'Y' for SOURCE_SYSTEM_CODE = '%s'.$$
               ELSE ''
           END, '%s', regexp_replace(source_system_code, ' +$', '')) AS message
FROM latest_extracts
