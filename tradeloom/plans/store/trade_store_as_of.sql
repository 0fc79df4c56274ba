WITH valid AS (
    SELECT *
    FROM generate_series(TIMESTAMP '2019-04-01', TIMESTAMP '2021-01-01', INTERVAL 3 MONTH) AS quarters (instant)
    JOIN trade_store ON start_dt <= instant AND (end_dt IS NULL OR end_dt > instant)
    WHERE src_system_cd IS NOT NULL AND rss_trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instant, src_system_cd, rss_trade_id
                               ORDER BY start_dt DESC, src_trade_qty DESC NULLS LAST, src_book_id DESC NULLS LAST) = 1
)
SELECT CAST(instant AS DATE) AS as_of_dt, src_system_cd, src_book_id, count(*) AS trade_count,
       CAST(sum(coalesce(src_trade_qty, 0)) AS DECIMAL(30, 6)) AS total_qty
FROM valid
GROUP BY ALL
