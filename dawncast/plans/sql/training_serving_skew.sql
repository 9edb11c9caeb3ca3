-- uses: forecast_days=training_forecast_days, serving_features, build_training_table
WITH pairs AS (
    SELECT t.series_id, abs(s.idx_ema20 / t.idx_ema20 - 1) AS gap,
           (t.idx_prev_close - t.idx_ema20) / t.idx_ema20 AS trained,
           (s.idx_prev_close - s.idx_ema20) / s.idx_ema20 AS served
    FROM build_training_table t JOIN serving_features s ON s.series_id = t.series_id AND as_of = trade_date
    WHERE s.idx_ema20 > 0 AND t.idx_ema20 > 0
)
SELECT series_id, count(*) AS n_days, avg(gap) AS mean_gap, max(gap) AS max_gap,
       count(*) FILTER (if(abs(trained) < 0.001, 0, sign(trained)) <> if(abs(served) < 0.001, 0, sign(served)))
           AS n_side_changes
FROM pairs
GROUP BY series_id
