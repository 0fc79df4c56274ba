-- uses: normalised_trades
WITH channels AS (
    SELECT src_e_trade_ind AS indicator, processed_trade, e_trade_ind_category = 'Voice' AS voice,
           e_trade_ind_category IN ('Electronic (Sales)', 'Electronic (Trade Desk)')
               AND indicator NOT IN ('DX', 'RBCDX') AS electronic
    FROM ref_data
    WHERE ref_type = 'CHANNEL' AND src_system_cd = 'TOME'
), tested AS (
    SELECT *,
           is_processed_trade = 'N' AND src_e_trade_ind IN (SELECT indicator FROM channels WHERE electronic)
           OR is_processed_trade = 'Y'
               AND src_e_trade_ind IN (SELECT indicator FROM channels WHERE electronic AND processed_trade = 'N')
               AS meets_electronic,
           src_e_trade_ind = 'VOIX' OR src_e_trade_ind IN (SELECT indicator FROM channels WHERE voice)
           OR is_processed_trade = 'Y'
               AND src_e_trade_ind IN (SELECT indicator FROM channels WHERE electronic AND processed_trade = 'Y')
               AS meets_voice
    FROM normalised_trades
)
SELECT *, CASE WHEN meets_electronic THEN 'E' WHEN meets_voice THEN 'V' ELSE ' ' END AS trade_ind_category
FROM tested
