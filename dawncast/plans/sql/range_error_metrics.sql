-- uses: range_residuals
SELECT series_id, member_no, target, count(*) AS n_rows, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
       avg((abs(residual) <= 0.5)::INT) AS within_half, avg((abs(residual) <= 1)::INT) AS within_one
FROM range_residuals
GROUP BY series_id, member_no, target
