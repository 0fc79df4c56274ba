-- The primary system's stage, without the ids.
-- uses: staged_trades
WITH trades AS (SELECT *, CAST(0 AS DECIMAL(20, 6)) AS zero, CAST(1 AS DECIMAL(20, 6)) AS one FROM staged_trades)
SELECT rss_trade_sk, src_system_cd, src_trade_id, src_last_update_dt, extract_dt, error_cd, src_provider,
       src_trade_dt, src_settlement_dt, src_maturity_dt, src_book_id, src_longnote_3, src_ccy_cd, src_risk_cd,
       src_e_trade_ind, src_comment, src_num_dealers, src_allocation_count, src_legal_entity, src_trade_qty,
       src_trade_price_amt, src_trade_proceeds_amt, src_trade_yield, src_issue_pvbp, src_revenue_sp_markup_amt,
       src_revenue_broker_amt, src_trader_value, src_security_id, src_security_nm, src_cusip, src_isin,
       src_client_id, src_client_nm, src_cdr_client_id, src_sub_account_nm, src_assigned_to_salesperson_id,
       src_coverage_salesperson_id, src_entered_by_salesperson_id, src_trader_id, src_trade_status_cd,
       src_trade_type, src_trade_subtype, src_orig_trade_src, src_order_id, src_native_book_id,
       src_settlement_trading_book, src_longnote_2, src_longnote_4, src_longnote_8, src_competitive_flag,
       src_pre_num_dealers, is_processed_trade, message_id, src_gtm_trade_id,

       src_trade_id_orig AS src_trans_id, src_ccy_cd AS src_settlement_ccy,
       trades.src_revenue_grid_amt AS revenue_grid_amt_orig,
       src_product_id, mapping_type, rss_product_id, trade_ind_category, grid_info,

       zero AS src_revenue_grid_amt, zero AS haircut_value, zero AS position_value,
       zero AS pre_repricing_adj_src_revenue_grid_amt, zero AS pre_repricing_adj_src_revenue_sp_markup_amt,
       zero AS pre_repricing_adj_src_revenue_ni_amt, zero AS pre_repricing_adj_src_trader_value,
       zero AS grid_after_haircut,
       one AS haircut_multiplier, one AS position_multiplier, one AS other_haircut_multiplier,
       one AS risk_code_multiplier_not_axe, one AS risk_code_multiplier_axe, one AS position_multiplier_axe,
       CAST(NULL AS VARCHAR) AS pre_repricing_adj_grid_info, '' AS src_book_legal_entity, '' AS src_is_processed_trade
FROM trades
WHERE is_primary
