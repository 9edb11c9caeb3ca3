-- uses: scored_history
WITH dated AS (
    SELECT *, date_trunc('month', trade_date) AS month_start FROM scored_history
), areas AS (
    SELECT series_id, member_no, month_start, avg((sign(up.pred_direction_prob - down.pred_direction_prob) + 1) / 2) AS area
    FROM dated up JOIN dated down USING (series_id, member_no, month_start)
    WHERE up.actual_direction = 1 AND down.actual_direction = 0
    GROUP BY series_id, member_no, month_start
), monthly AS (
    SELECT series_id, member_no, avg(abs(high_error)) AS high_mae, sqrt(avg(high_error ** 2)) AS high_rmse,
           avg(abs(low_error)) AS low_mae, sqrt(avg(low_error ** 2)) AS low_rmse, avg(correct::INT) AS accuracy,
           coalesce(any_value(area), 0.5) AS auc
    FROM dated LEFT JOIN areas USING (series_id, member_no, month_start)
    GROUP BY series_id, member_no, month_start
)
SELECT series_id, member_no, metric, count(*)::INT AS n_months, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM monthly UNPIVOT (value FOR metric IN (high_mae, high_rmse, low_mae, low_rmse, accuracy, auc))
GROUP BY series_id, member_no, metric
