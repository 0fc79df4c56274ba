-- uses: batch_admission
SELECT source_system_code, extract_id, extract_count, ready_count, verdict, error_code
FROM batch_admission
JOIN (SELECT source_system_code, count(*) AS extract_count FROM etl_control GROUP BY ALL) USING (source_system_code)
