-- uses: credited_trades
SELECT rss_trade_sk, src_last_update_dt, extract_dt, src_trade_status_cd, rss_sales_person_id, src_book_id,
       rss_product_id, src_risk_cd, src_ccy_cd, trade_ind_category, src_trade_dt, grid_info,
       revenue_grid_amt_orig, markup_amt, fx_rate,
       haircut_multiplier, grid_after_haircut, haircut_value, position_multiplier, revenue_grid_amt, position_value,
       sales_credit, sales_credit_cad,
       pre_haircut_multiplier, pre_grid_after_haircut, pre_haircut_value, pre_position_multiplier,
       pre_revenue_grid_amt, pre_position_value, pre_sales_credit, pre_sales_credit_cad
FROM credited_trades
