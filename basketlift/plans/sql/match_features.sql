SELECT ref_dt, crn, is_target, cvm,
       a / n AS rank_8wk, b / n AS rank_26wk, c / m AS rank_value, d / m AS rank_sow
FROM rank_positions
