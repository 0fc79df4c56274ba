-- uses: batch_admission, landing_by_provider, grid_adjustment_resolve
WITH batch AS (
    SELECT count(*) AS extracts, coalesce(sum(row_count), 0) AS landed, coalesce(sum(good_count), 0) AS good,
           count(landing_table) > 0 AS has_provider
    FROM landing_by_provider
    WHERE source_system_code = 'TOME'
      AND source_system_code IN (SELECT source_system_code FROM batch_admission WHERE verdict = 'admitted')
), grid AS (
    SELECT count(*) FILTER (NOT inherited) AS direct, count(*) AS resolved
    FROM grid_adjustment_resolve
    WHERE grid_nm = 'ADJUSTMENT' AND src_system_cd = 'TOME'
), steps AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS task_no,
           unnest(['admit', 'pick', 'direct', 'inherit', 'screen']) AS step_nm,
           unnest(['batch', 'landed', 'grid', 'grid', 'good']) AS table_nm,
           CAST(unnest([extracts, landed, direct, resolved, good]) AS BIGINT) AS row_count,
           unnest([true, has_provider, landed > 0, landed > 0, landed > 0]) AS runs
    FROM batch, grid
)
SELECT * EXCLUDE (runs) FROM steps WHERE runs
