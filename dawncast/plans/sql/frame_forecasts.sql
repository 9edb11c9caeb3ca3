-- The published forecast for each serving frame, without the two optional judges.
-- uses: feature_rows=served_feature_rows, tree_predictions, gap_adjustment, diffusion_index, frame_regimes
WITH joined AS (
    SELECT *, legacy_mode OR hybrid_direction_prob IS NULL AS legacy,
           if(legacy, pred_direction_prob, hybrid_direction_prob) AS p,
           (pred_high_pct + pred_low_pct) / 2 AS c,
           c + (pred_high_pct - c) * volatility_multiplier + gap_high_adj AS h,
           c + (pred_low_pct - c) * volatility_multiplier + gap_low_adj AS l
    FROM feature_rows
    JOIN tree_predictions USING (series_id, trade_date)
    JOIN gap_adjustment g USING (series_id, trade_date)
    JOIN diffusion_index USING (series_id, trade_date)
    JOIN (SELECT *, as_of AS trade_date FROM frame_regimes) USING (series_id, trade_date)
    JOIN series_setup USING (series_id)
)
SELECT series_id, as_of, idx_prev_close AS reference_price,
       round_even(h * 1000, 0) / 1000 AS predicted_high_pct, round_even(l * 1000, 0) / 1000 AS predicted_low_pct,
       round_even(reference_price * (1 + h / 100), 0)::BIGINT AS predicted_high,
       round_even(reference_price * (1 + l / 100), 0)::BIGINT AS predicted_low,
       round_even(reference_price * (1 + h / 100) - reference_price * (1 + l / 100), 0)::BIGINT AS predicted_range,
       round_even((h - l) * 1000, 0) / 1000 AS predicted_range_pct, round_even(p * 1000, 0) / 1000 AS model_prob,
       if(p > 0.5, 'UP', 'DOWN') AS direction,
       round_even((0.5 + if(diffusion_direction = direction, 0.5, -0.5)::DOUBLE * abs(diffusion) / total_factors) * 1000, 0)
           / 1000 AS confidence,
       diffusion, bullish_count, bearish_count, total_factors, bullish_factors, bearish_factors,
       diffusion_direction IN (direction, 'NEUTRAL') AS model_diffusion_agree,
       volatility_regime, volatility_multiplier, gap_adjustment, if(legacy, 'legacy', 'hybrid') AS model_type
FROM joined
