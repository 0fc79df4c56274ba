-- Good rows of every feed and system with clean codes.
-- uses: landing_conform
WITH trades AS (
    SELECT row_number() OVER () AS row_no, *, left(src_book_id, 40) AS src_product_id,
           feed = 'lake' AND src_system_cd = 'TOME' AS is_primary,
           src_book_id IN ('HKNONCRE', 'KFICCRRA', 'HFICTAIW', 'KFICTAIW', 'KT', 'HKCORPS1', 'NCREASA2')
               AND EXISTS (FROM ref_data
                           WHERE ref_type = 'BOOK' AND src_system_cd = 'TOME' AND src_book_id = src_longnote_3)
               AS redirected
    FROM landing_conform
    WHERE error_cd = '0'
)
SELECT * REPLACE (
    if(redirected, src_longnote_3, src_book_id) AS src_book_id,
    coalesce(src_risk_cd, '') AS src_risk_cd,
    coalesce(src_instrument_ccy, src_ccy_cd, '') AS src_ccy_cd,
    if(starts_with(src_comment, 'VOIX'), 'VOIX', src_e_trade_ind) AS src_e_trade_ind)
FROM trades
