SELECT src_system_cd, rss_trade_sk, src_last_update_dt, extract_dt, src_trade_qty, src_trade_status_cd, src_book_id
FROM landing_lake
WHERE error_cd = '0' AND src_system_cd IS NOT NULL AND rss_trade_sk IS NOT NULL AND src_last_update_dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_system_cd, rss_trade_sk
                           ORDER BY src_last_update_dt DESC, extract_dt DESC NULLS LAST, src_trade_qty DESC NULLS LAST,
                                    src_trade_status_cd DESC NULLS LAST, src_book_id DESC NULLS LAST) = 1
