-- uses: training_cells
SELECT series_id, column_name AS target, count(*) AS n_rows, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM training_cells
WHERE feature_no IS NULL
GROUP BY series_id, column_name
