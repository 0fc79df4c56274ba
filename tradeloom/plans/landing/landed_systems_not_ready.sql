-- uses: landing_conform
SELECT src_system_cd, count(*) AS waiting_rows, min(extract_dt) AS oldest_extract_dt,
       EXISTS (FROM etl_control WHERE source_system_code = src_system_cd) AS registered
FROM landing_conform
WHERE error_cd = '0' AND src_system_cd IS NOT NULL
  AND NOT EXISTS (FROM etl_control WHERE source_system_code = src_system_cd AND status = 'Y')
GROUP BY src_system_cd
