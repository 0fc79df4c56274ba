SELECT rss_trade_sk, src_last_update_dt, src_book_id, src_trade_dt, rss_product_id, start_dt, end_dt
FROM landing_lake
JOIN product_xref USING (src_system_cd)
WHERE src_system_cd = 'TOME' AND error_cd = '0' AND xref_type = 'DATED'
  AND src_book_id = src_sys_product_id AND start_dt <= src_trade_dt AND src_trade_dt < end_dt
