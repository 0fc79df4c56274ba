-- The rate into CAD for each foreign currency and trade date in the lake feed that has one.
SELECT ccy, trade_dt, fx_rate_id, fx_rate
FROM (SELECT DISTINCT coalesce(src_instrument_ccy, src_ccy_cd, '') AS ccy, src_trade_dt AS trade_dt FROM landing_lake)
JOIN fx_rates ON from_currency_code = ccy AND fx_rate_date <= trade_dt
WHERE ccy <> 'CAD' AND to_currency_code = 'CAD' AND error_cd = '0' AND fx_rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ccy, trade_dt ORDER BY fx_rate_date DESC, fx_rate_id DESC) = 1
