SELECT landed.src_system_cd, rss_trade_sk, src_last_update_dt, max(start_dt) AS stored_latest_dt,
       CASE WHEN count(start_dt) = 0 THEN 'new'
            WHEN bool_or(start_dt = src_last_update_dt) THEN 'replay'
            WHEN bool_and(start_dt < src_last_update_dt) THEN 'newer'
            ELSE 'backdated' END AS change_type
FROM landing_lake AS landed
LEFT JOIN trade_store ON trade_store.src_system_cd = landed.src_system_cd AND rss_trade_id = rss_trade_sk
WHERE error_cd = '0'
  AND landed.src_system_cd IS NOT NULL AND rss_trade_sk IS NOT NULL AND src_last_update_dt IS NOT NULL
GROUP BY landed.src_system_cd, rss_trade_sk, src_last_update_dt
