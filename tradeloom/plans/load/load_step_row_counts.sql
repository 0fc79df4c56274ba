-- uses: mapped_trades
UNPIVOT (
    SELECT count(*) AS good,
           count(*) FILTER (redirected) AS book_remap,
           count(*) FILTER (starts_with(src_comment, 'VOIX')) AS voice_comment,
           count(*) FILTER (rule_no = 1) AS map_book,
           count(*) FILTER (rule_no = 2) AS map_note,
           count(*) FILTER (rule_no > 2 AND row_no IN (SELECT row_no FROM mapping_candidates WHERE rule_no = 4))
               AS map_plain,
           count(*) FILTER (rule_no = 3) AS map_dated,
           count(*) FILTER (meets_voice) AS channel_voice,
           count(*) FILTER (trade_ind_category = 'E') AS channel_electronic
    FROM mapped_trades
    WHERE is_primary
) ON COLUMNS(*) INTO NAME step_nm VALUE row_count
