-- uses: training_cells
SELECT series_id, a.column_name AS feature_a, b.column_name AS feature_b, count(*) AS n_rows,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM training_cells a JOIN training_cells b USING (series_id, trade_date)
WHERE a.feature_no > b.feature_no
GROUP BY series_id, feature_a, feature_b
