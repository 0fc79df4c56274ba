SELECT src_system_cd, CAST(src_last_update_dt AS DATE) AS update_day, count(*) AS row_count,
       count(*) FILTER (error_cd IS DISTINCT FROM '0') AS bad_rows,
       count(*) FILTER (extract_dt > src_last_update_dt + INTERVAL 24 HOURS) AS late_rows,
       CAST(coalesce(sum(src_trade_qty) FILTER (error_cd = '0'), 0) AS DECIMAL(30, 6)) AS good_qty
FROM landing_lake
WHERE src_last_update_dt IS NOT NULL
GROUP BY ALL
