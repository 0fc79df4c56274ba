-- uses: classified_trades
SELECT src_assigned_to_salesperson_id, CAST(date_trunc('month', src_trade_dt) AS DATE) AS trade_month,
       count(*) FILTER (trade_ind_category = 'E') AS electronic_rows,
       count(*) FILTER (trade_ind_category = 'V') AS voice_rows,
       count(*) FILTER (trade_ind_category = ' ') AS other_rows,
       electronic_rows / nullif(electronic_rows + voice_rows, 0) AS electronic_share
FROM classified_trades
WHERE is_primary
GROUP BY src_assigned_to_salesperson_id, trade_month
