-- The primary system's trades with everything that the six grids give for them,
-- once with their normalised codes and once as staged.
-- uses: staged_trades, grid_risk_resolve, grid_adjustment_resolve
WITH trades AS (
    SELECT *, false AS staged FROM labelled_trades WHERE is_primary
    UNION ALL
    SELECT * REPLACE (-row_no AS row_no), true FROM staged_trades WHERE is_primary
), risk AS (
    SELECT row_no,
           min(multiplier) FILTER (grid_nm = 'RISK') AS risk_multiplier,
           min(multiplier) FILTER (grid_nm = 'RISK_CCY' AND grid.src_ccy_cd = trades.src_ccy_cd) AS ccy_multiplier,
           min(multiplier) FILTER (grid_nm = 'RISK_CCY_PRE' AND grid.src_ccy_cd = trades.src_ccy_cd)
               AS pre_ccy_multiplier,
           min(multiplier) FILTER (grid_nm = 'RISK_CCY_CHANNEL' AND grid.src_ccy_cd = trades.src_ccy_cd
                                   AND etrade_flag = trade_ind_category) AS channel_multiplier
    FROM trades
    JOIN grid_risk_resolve AS grid USING (src_system_cd, rss_product_id, src_risk_cd)
    WHERE start_dt <= src_trade_dt AND src_trade_dt < end_dt
    GROUP BY row_no
), adjustment AS (
    SELECT row_no,
           min(multiplier) FILTER (grid_nm = 'ADJUSTMENT') AS factor,
           min(multiplier) FILTER (grid_nm = 'ADJUSTMENT_PRE') AS pre_factor
    FROM trades
    JOIN grid_adjustment_resolve USING (src_system_cd, rss_product_id)
    WHERE cc_code = src_ccy_cd AND start_dt <= src_trade_dt AND src_trade_dt < end_dt
    GROUP BY row_no
)
SELECT * REPLACE (coalesce(factor, 1) AS factor, coalesce(pre_factor, 1) AS pre_factor)
FROM trades
LEFT JOIN risk USING (row_no)
LEFT JOIN adjustment USING (row_no)
