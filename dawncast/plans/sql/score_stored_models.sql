-- uses: feature_rows=build_training_table, tree_predictions
SELECT series_id, trade_date, high_pct AS actual_high_pct, low_pct AS actual_low_pct, direction AS actual_direction,
       pred_high_pct, pred_low_pct, pred_direction_prob, (pred_direction_prob > 0.5)::INT AS pred_direction,
       hybrid_direction_prob, high_pct - pred_high_pct AS high_error, low_pct - pred_low_pct AS low_error,
       abs(pred_direction_prob - 0.5) * 2 AS confidence
FROM feature_rows JOIN tree_predictions USING (series_id, trade_date)
