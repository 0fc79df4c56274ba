-- uses: priced_trades
SELECT src_book_id, CAST(date_trunc('month', src_trade_dt) AS DATE) AS trade_month,
       count(*) AS row_count, count(*) FILTER (factor <> pre_factor) AS changed_rows,
       CAST(sum(round(amount * factor, 6)) AS DECIMAL(30, 6)) AS revenue,
       CAST(sum(round(amount * pre_factor, 6)) AS DECIMAL(30, 6)) AS pre_revenue
FROM (SELECT *, CAST(coalesce(src_revenue_grid_amt, 0) AS DECIMAL(38, 6)) AS amount FROM priced_trades)
WHERE NOT staged
GROUP BY src_book_id, trade_month
