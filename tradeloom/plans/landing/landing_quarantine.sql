-- uses: landing_conform
SELECT * FROM (
    SELECT feed, src_system_cd, rss_trade_sk, src_last_update_dt, src_trade_id, error_cd,
           CASE WHEN error_cd IS DISTINCT FROM '0' THEN 'error_code'
                WHEN src_system_cd IS NULL THEN 'no_system'
                WHEN NOT EXISTS (FROM etl_control WHERE source_system_code = src_system_cd) THEN 'unknown_system'
           END AS reason
    FROM landing_conform
)
WHERE reason IS NOT NULL
