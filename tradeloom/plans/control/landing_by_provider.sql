-- uses: latest_extracts, landing_conform
WITH chosen AS (
    SELECT *, CASE src_provider WHEN 'OTIS' THEN 'landing_direct' WHEN 'LAKE' THEN 'landing_lake' END AS landing_table
    FROM latest_extracts
)
SELECT source_system_code, chosen.src_provider, landing_table,
       count(feed) AS row_count, count(*) FILTER (error_cd = '0') AS good_count,
       CASE WHEN landing_table IS NULL THEN 'unknown_provider' WHEN row_count = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM chosen
LEFT JOIN landing_conform ON src_system_cd = source_system_code AND landing_table = 'landing_' || feed
GROUP BY source_system_code, chosen.src_provider, landing_table
