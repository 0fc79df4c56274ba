-- Staged trades with their salesperson, their rate and both sets of credit figures.
-- uses: priced_trades, reporting_rates, unknown_members
WITH trades AS (
    SELECT * REPLACE (if(src_ccy_cd = 'CAD', 1, fx_rate) AS fx_rate),
           coalesce((SELECT min(member_id) FROM ref_data
                     WHERE ref_type = 'SALESPERSON' AND member_cd = src_assigned_to_salesperson_id),
                    (SELECT member_id FROM unknown_members WHERE member_role = 'salesperson')) AS rss_sales_person_id,
           CASE WHEN grid_rule_no IN (1, 2) THEN 1 END AS fixed_haircut,
           CASE WHEN grid_rule_no = 1 THEN 0 WHEN grid_rule_no IN (2, 3) THEN 1 END AS fixed_position
    FROM priced_trades
    LEFT JOIN reporting_rates ON ccy = src_ccy_cd AND trade_dt = src_trade_dt
    WHERE staged
)
SELECT *,
       coalesce(src_revenue_grid_amt, 0) AS revenue_grid_amt_orig,
       coalesce(src_revenue_sp_markup_amt, 0) AS markup_amt,

       coalesce(fixed_haircut, factor) AS haircut_multiplier,
       CAST(revenue_grid_amt_orig * haircut_multiplier AS DECIMAL(30, 6)) AS grid_after_haircut,
       CAST(revenue_grid_amt_orig - grid_after_haircut AS DECIMAL(30, 6)) AS haircut_value,
       coalesce(fixed_position, channel_multiplier, ccy_multiplier, risk_multiplier, 1) AS position_multiplier,
       CAST(grid_after_haircut * position_multiplier AS DECIMAL(30, 6)) AS revenue_grid_amt,
       CAST(revenue_grid_amt - grid_after_haircut AS DECIMAL(30, 6)) AS position_value,
       CAST(revenue_grid_amt + markup_amt AS DECIMAL(30, 6)) AS sales_credit,
       CAST(sales_credit * fx_rate AS DECIMAL(30, 6)) AS sales_credit_cad,

       coalesce(fixed_haircut, pre_factor) AS pre_haircut_multiplier,
       CAST(revenue_grid_amt_orig * pre_haircut_multiplier AS DECIMAL(30, 6)) AS pre_grid_after_haircut,
       CAST(revenue_grid_amt_orig - pre_grid_after_haircut AS DECIMAL(30, 6)) AS pre_haircut_value,
       coalesce(fixed_position, channel_multiplier, pre_ccy_multiplier, risk_multiplier, 1) AS pre_position_multiplier,
       CAST(pre_grid_after_haircut * pre_position_multiplier AS DECIMAL(30, 6)) AS pre_revenue_grid_amt,
       CAST(pre_revenue_grid_amt - pre_grid_after_haircut AS DECIMAL(30, 6)) AS pre_position_value,
       CAST(pre_revenue_grid_amt + markup_amt AS DECIMAL(30, 6)) AS pre_sales_credit,
       CAST(pre_sales_credit * fx_rate AS DECIMAL(30, 6)) AS pre_sales_credit_cad
FROM trades
