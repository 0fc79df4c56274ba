SELECT fx_rate_id, from_currency_code, to_currency_code, fx_rate_date, fx_rate, error_cd, producer_last_update_id
FROM fx_rates
UNION ALL
SELECT (SELECT coalesce(max(fx_rate_id), 0) FROM fx_rates) + row_number() OVER (ORDER BY code),
       code, code, DATE '1900-01-01', 1, '0', 'RSS'
FROM (VALUES ('CAD'), ('USD')) AS needed (code)
WHERE NOT EXISTS (FROM fx_rates WHERE from_currency_code = code AND to_currency_code = code)
