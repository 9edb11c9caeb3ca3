-- Each scored row once for its high and once for its low.
-- uses: scored_history
SELECT series_id, member_no, trade_date, 'high' AS target, actual_high_pct AS actual, pred_high_pct AS predicted,
       high_error AS residual
FROM scored_history
UNION ALL
SELECT series_id, member_no, trade_date, 'low', actual_low_pct, pred_low_pct, low_error FROM scored_history
