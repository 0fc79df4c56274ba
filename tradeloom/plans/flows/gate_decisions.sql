-- The outcome of both gates of every step of each system's flow.
-- uses: latest_extracts, flow_file_load
WITH probed AS (
    SELECT source_system_code, probe, count(*) AS found
    FROM (
        SELECT source_system_code, 'ready' AS probe FROM etl_control WHERE status = 'Y'
        UNION ALL SELECT src_system_cd, 'landing_lake' FROM landing_lake
        UNION ALL SELECT src_system_cd, 'landing_direct' FROM landing_direct
        UNION ALL SELECT src_system_cd, 'trade_store' FROM trade_store
    )
    GROUP BY ALL
)
SELECT source_system_code, flow_id, step_id, step_nm, skip_cd, gate, nullif(branch_no, 0) AS branch_no, outcome
FROM latest_extracts
JOIN flow_file_load AS edges USING (flow_id)
LEFT JOIN probed USING (source_system_code, probe)
WHERE branch_no = 0 OR test = 'notexist' AND found IS NULL OR test = 'bool' AND coalesce(found, 0) >= min_rows
QUALIFY row_number() OVER (PARTITION BY source_system_code, step_id, gate
                           ORDER BY edges.branch_no = 0, edges.branch_no) = 1
