-- uses: latest_extracts, landing_by_provider, unknown_members
WITH present AS (SELECT member_role FROM unknown_members WHERE member_id IS NOT NULL)
SELECT source_system_code, extract_id,
       unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS check_no,
       unnest([0, -10, -20, -20, -25, -39, -50, -60, -80]) AS error_code,
       unnest([ready_count > 0,
               status IS NOT DISTINCT FROM 'Y',
               ready_count = 1,
               row_count > 0,
               'security' IN (FROM present),
               'structured_product' IN (FROM present),
               'product' IN (FROM present),
               'rate' IN (FROM present),
               'salesperson' IN (FROM present)]) AS passes
FROM latest_extracts
JOIN landing_by_provider USING (source_system_code)
