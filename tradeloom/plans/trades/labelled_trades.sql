-- uses: mapped_trades, product_ancestor_bridge
WITH traits AS (
    SELECT *, src_risk_cd IN ('A', 'AE', 'SA') AS is_axe,
           src_book_id IN ('ECREHYLD', 'ECREHYAE') AS in_high_yield_book,
           src_ccy_cd IN ('EUR', 'GBP') AS in_european_currency,
           rss_product_id IN (SELECT rss_product_id FROM product_ancestor_bridge WHERE ancestor_nm = 'High Yield')
               AS under_high_yield,
           rss_product_id IN (SELECT rss_product_id FROM product_ancestor_bridge WHERE ancestor_nm = 'Credit')
               AS under_credit
    FROM mapped_trades
)
SELECT *,
       CASE WHEN src_risk_cd = 'B' THEN 1
            WHEN is_axe AND src_trade_dt >= DATE '2019-10-18' AND src_e_trade_ind = 'VOIX'
                 AND (in_high_yield_book AND in_european_currency OR under_high_yield AND src_ccy_cd = 'USD') THEN 2
            WHEN is_axe AND src_trade_dt >= DATE '2019-11-01' AND trade_ind_category <> 'V'
                 AND (src_num_dealers IS NULL OR src_num_dealers NOT BETWEEN 1 AND 5)
                 AND (in_high_yield_book OR under_credit AND in_european_currency) THEN 3
       END AS grid_rule_no,
       ['RSS-1840: HAIRCUT_MULTIPLIER = 1.0, RISK_CODE_MULTIPLIER_NOT_AXE = 0.0, RISK_CODE_MULTIPLIER_AXE = 1.0',
        'CSIP-6112: RISK_CODE_MULTIPLIER_AXE = 1.0, HAIRCUT = 1.0',
        'CSIP-5407: RISK_CODE_MULTIPLIER_AXE = 1.0'][grid_rule_no] AS grid_info
FROM traits
