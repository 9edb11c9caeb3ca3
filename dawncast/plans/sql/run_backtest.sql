-- uses: score_stored_models
WITH areas AS (
    SELECT series_id, avg((sign(up.pred_direction_prob - down.pred_direction_prob) + 1) / 2) AS area
    FROM score_stored_models up JOIN score_stored_models down USING (series_id)
    WHERE up.actual_direction = 1 AND down.actual_direction = 0
    GROUP BY series_id
)
SELECT series_id, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       avg(abs(high_error)) AS high_mae, sqrt(avg(high_error ** 2)) AS high_rmse,
       avg((abs(high_error) <= 0.5)::INT) AS high_within_half, avg((abs(high_error) <= 1)::INT) AS high_within_one,
       avg(abs(low_error)) AS low_mae, sqrt(avg(low_error ** 2)) AS low_rmse,
       avg((abs(low_error) <= 0.5)::INT) AS low_within_half, avg((abs(low_error) <= 1)::INT) AS low_within_one,
       count(*) FILTER (actual_direction = 0 AND pred_direction = 0) AS tn,
       count(*) FILTER (actual_direction = 0 AND pred_direction = 1) AS fp,
       count(*) FILTER (actual_direction = 1 AND pred_direction = 0) AS fn,
       count(*) FILTER (actual_direction = 1 AND pred_direction = 1) AS tp,
       (tp + tn) / n_rows AS accuracy, tp / greatest(tp + fp, 1) AS precision_up, tp / greatest(tp + fn, 1) AS recall_up,
       coalesce(any_value(area), 0.5) AS auc
FROM score_stored_models LEFT JOIN areas USING (series_id)
GROUP BY series_id
