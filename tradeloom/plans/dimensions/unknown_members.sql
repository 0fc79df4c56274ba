WITH roles (member_role, ids) AS (
    SELECT 'security', list(member_id) FROM ref_data WHERE ref_type = 'SECURITY' AND member_nm = 'UNKNOWN'
    UNION ALL
    SELECT 'salesperson', list(member_id) FROM ref_data WHERE ref_type = 'SALESPERSON' AND member_nm = 'UNKNOWN'
    UNION ALL
    SELECT 'structured_product', list(rss_product_id) FROM product_tree WHERE product_nm = 'Structured Rates'
    UNION ALL
    SELECT 'product', list(rss_product_id) FROM product_tree WHERE contains(upper(product_nm), 'UNKNOWN')
    UNION ALL
    SELECT 'rate', list(fx_rate_id) FROM fx_rates
    WHERE from_currency_code = 'RSS' AND to_currency_code = 'RSS' AND fx_rate_date = DATE '1900-01-01'
    UNION ALL
    SELECT 'rate_cad', list(fx_rate_id) FROM fx_rates WHERE from_currency_code = 'CAD' AND to_currency_code = 'CAD'
    UNION ALL
    SELECT 'rate_usd', list(fx_rate_id) FROM fx_rates WHERE from_currency_code = 'USD' AND to_currency_code = 'USD'
)
SELECT member_role, list_min(ids) AS member_id, coalesce(len(list_distinct(ids)), 0) AS match_count
FROM roles
