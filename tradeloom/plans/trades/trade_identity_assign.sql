SELECT row_number() OVER (ORDER BY rss_trade_sk NULLS FIRST, src_last_update_dt NULLS FIRST, extract_dt NULLS FIRST)
           AS id,
       rss_trade_sk, src_last_update_dt, extract_dt
FROM landing_lake
WHERE src_system_cd = 'TOME' AND error_cd = '0'
