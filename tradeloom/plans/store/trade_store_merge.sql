-- uses: superseding_rows, superseded_trades_delete
WITH incoming AS (
    SELECT rss_trade_sk AS rss_trade_id, src_system_cd, src_last_update_dt AS start_dt,
           src_trade_dt, src_book_id, src_trade_qty
    FROM superseding_rows
    WHERE rss_trade_sk IS NOT NULL AND src_last_update_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rss_trade_sk, src_last_update_dt
                               ORDER BY extract_dt DESC NULLS LAST, src_trade_qty DESC NULLS LAST,
                                        src_trade_dt DESC NULLS LAST, src_book_id DESC NULLS LAST) = 1
), versions AS (
    FROM superseded_trades_delete UNION ALL BY NAME FROM incoming
), linked AS (
    SELECT *,
           src_system_cd = 'TOME' AND start_dt IS NOT NULL AND rss_trade_id IN (SELECT rss_trade_id FROM incoming)
               AS relinked,
           (SELECT min(start_dt) FROM versions
            WHERE src_system_cd = own.src_system_cd AND rss_trade_id = own.rss_trade_id AND start_dt > own.start_dt)
               AS next_start_dt
    FROM versions AS own
)
SELECT * EXCLUDE (relinked, next_start_dt) REPLACE (
    if(relinked, next_start_dt, end_dt) AS end_dt,
    if(relinked, if(next_start_dt IS NULL, 'Y', 'N'), is_current_ind) AS is_current_ind)
FROM linked
