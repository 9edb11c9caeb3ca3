-- uses: usable_scores, target_bars
SELECT series_id, trade_date, member_no,
       (high_price - open_price) / open_price * 100 AS actual_high_pct,
       (low_price - open_price) / open_price * 100 AS actual_low_pct,
       (close_price > open_price)::INT AS actual_direction,
       pred_high_pct, pred_low_pct, pred_direction_prob, (pred_direction_prob > 0.5)::INT AS pred_direction,
       actual_high_pct - pred_high_pct AS high_error, actual_low_pct - pred_low_pct AS low_error,
       actual_direction = pred_direction AS correct, abs(pred_direction_prob - 0.5) * 2 AS confidence
FROM usable_scores JOIN target_bars USING (series_id, trade_date)
