-- uses: mapped_trades
SELECT src_book_id, count(*) AS row_count, CAST(sum(coalesce(src_revenue_grid_amt, 0)) AS DECIMAL(30, 6)) AS revenue,
       min(src_trade_dt) AS first_trade_dt, max(src_trade_dt) AS last_trade_dt,
       EXISTS (FROM ref_data WHERE ref_type = 'BOOK' AND src_system_cd = 'TOME' AND src_book_id = trades.src_book_id)
           AS known_book
FROM mapped_trades AS trades
WHERE is_primary AND rule_no = 5
GROUP BY src_book_id
