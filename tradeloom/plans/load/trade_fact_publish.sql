-- uses: lake_extract, credited_trades, fx_identity_seed
WITH candidates AS (
    SELECT rss_trade_sk AS rss_trade_id, src_last_update_dt AS start_dt, extract_id, extract_dt, src_trade_qty,
           rss_product_id,
           coalesce((SELECT min(member_id) FROM ref_data WHERE ref_type = 'SECURITY' AND member_cd = src_security_id),
                    (SELECT member_id FROM unknown_members WHERE member_role = 'security')) AS rss_security_id,
           rss_sales_person_id,
           if(src_ccy_cd = 'CAD',
              (SELECT min(fx_rate_id) FROM fx_identity_seed
               WHERE from_currency_code = 'CAD' AND to_currency_code = 'CAD'),
              coalesce(fx_rate_id, (SELECT member_id FROM unknown_members WHERE member_role = 'rate'))) AS fx_rate_id,
           sales_credit_cad AS revenue_cad, pre_sales_credit_cad AS pre_revenue_cad
    FROM lake_extract
    JOIN credited_trades ON src_provider IS DISTINCT FROM 'POTS'
    WHERE rss_trade_sk IS NOT NULL AND src_last_update_dt IS NOT NULL
), versions AS (
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY rss_trade_id, start_dt
        ORDER BY extract_dt DESC, src_trade_qty DESC, rss_product_id DESC, rss_security_id DESC,
                 rss_sales_person_id DESC, fx_rate_id DESC, revenue_cad DESC, pre_revenue_cad DESC) = 1
)
SELECT rss_trade_id, start_dt, lead(start_dt) OVER (PARTITION BY rss_trade_id ORDER BY start_dt) AS end_dt,
       if(end_dt IS NULL, 'Y', 'N') AS is_current_ind, * EXCLUDE (rss_trade_id, start_dt)
FROM versions
