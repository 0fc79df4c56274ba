-- uses: reporting_rates, fx_identity_seed, unknown_members
WITH trades AS (
    SELECT * REPLACE (coalesce(src_instrument_ccy, src_ccy_cd, '') AS src_ccy_cd) FROM landing_lake WHERE error_cd = '0'
)
SELECT rss_trade_sk, src_last_update_dt, src_ccy_cd,
       CASE WHEN src_ccy_cd = 'CAD'
            THEN (SELECT min(fx_rate_id) FROM fx_identity_seed
                  WHERE from_currency_code = 'CAD' AND to_currency_code = 'CAD')
            ELSE coalesce(rate.fx_rate_id, (SELECT member_id FROM unknown_members WHERE member_role = 'rate'))
       END AS fx_rate_id,
       if(src_ccy_cd = 'CAD', 1, rate.fx_rate) AS fx_rate,
       CAST(CAST(src_revenue_grid_amt AS DECIMAL(38, 6)) * if(src_ccy_cd = 'CAD', 1, rate.fx_rate) AS DECIMAL(30, 6))
           AS revenue_cad
FROM trades
LEFT JOIN reporting_rates AS rate ON ccy = src_ccy_cd AND trade_dt = src_trade_dt
