-- uses: labelled_trades
SELECT * REPLACE (
    if(src_provider = 'LAKE', src_cpty_legal_entity, src_legal_entity) AS src_legal_entity,
    if(src_risk_cd = 'NR' AND src_trade_dt >= DATE '2011-11-01' AND starts_with(src_comment, 'TWUD'),
       'NR-INVALID', src_risk_cd) AS src_risk_cd,
    coalesce(src_trade_qty, 0) AS src_trade_qty)
FROM labelled_trades
