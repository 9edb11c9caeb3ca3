-- uses: forecast_days=traded_forecast_days, feature_rows=served_feature_rows
-- uses: tree_predictions, gap_adjustment, frame_regimes, target_bars
SELECT rules, count(*) AS n_forecasts, avg(abs(actual_high - h)) AS high_mae, avg(abs(actual_low - l)) AS low_mae,
       avg(h - l) AS mean_width, avg((actual_high <= h AND actual_low >= l)::INT) AS range_held
FROM (
    SELECT rules, (high_price / idx_prev_close - 1) * 100 AS actual_high, (low_price / idx_prev_close - 1) * 100 AS actual_low,
           (pred_high_pct - pred_low_pct) / 2 * if(rules = 'model', 0, volatility_multiplier - 1) AS widening,
           pred_high_pct + widening + gap_high_adj * gap_scale AS h, pred_low_pct - widening + gap_low_adj * gap_scale AS l
    FROM (
        SELECT *, unnest(['model', 'volatility', 'volatility_and_gap', 'volatility_and_gap_in_percent']) AS rules,
               unnest([0, 0, 1, 100]) AS gap_scale
        FROM feature_rows
        JOIN tree_predictions USING (series_id, trade_date)
        JOIN gap_adjustment USING (series_id, trade_date)
        JOIN (SELECT *, as_of AS trade_date FROM frame_regimes) USING (series_id, trade_date)
        JOIN target_bars USING (series_id, trade_date)
        WHERE idx_prev_close > 0
    )
)
GROUP BY rules
