-- uses: batch_admission
WITH admitted AS (SELECT extract_id FROM batch_admission WHERE verdict = 'admitted')
SELECT * FROM etl_log ANTI JOIN admitted USING (extract_id)
UNION ALL BY NAME
SELECT extract_id, 1 AS log_type, -10000 AS log_code, 'Unexpected Error' AS message FROM admitted
