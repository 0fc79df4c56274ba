-- uses: landing_conform
WITH versions AS (
    SELECT feed, src_system_cd, rss_trade_sk, src_last_update_dt, count(*) AS n, max(src_trade_qty) AS qty
    FROM landing_conform
    WHERE error_cd = '0' AND src_system_cd IS NOT NULL AND rss_trade_sk IS NOT NULL AND src_last_update_dt IS NOT NULL
    GROUP BY ALL
)
SELECT src_system_cd, rss_trade_sk, src_last_update_dt,
       coalesce(lake.n, 0) AS lake_rows, coalesce(direct.n, 0) AS direct_rows,
       lake.qty AS lake_qty, direct.qty AS direct_qty,
       CASE WHEN direct.n IS NULL THEN 'lake_only'
            WHEN lake.n IS NULL THEN 'direct_only'
            WHEN lake.qty IS NOT DISTINCT FROM direct.qty THEN 'equal'
            ELSE 'different' END AS state
FROM (FROM versions WHERE feed = 'lake') AS lake
FULL JOIN (FROM versions WHERE feed = 'direct') AS direct USING (src_system_cd, rss_trade_sk, src_last_update_dt)
