-- uses: read_forecast_log, target_bars
SELECT f.series_id, date_trunc('month', forecast_date)::DATE AS month_start, count(*) AS n_forecasts,
       avg((direction = outcome)::INT) AS accuracy,
       avg((high_price <= predicted_high AND low_price >= predicted_low)::INT) AS range_held,
       avg(abs(high_price - predicted_high)) AS high_mae_points, avg(abs(low_price - predicted_low)) AS low_mae_points
FROM read_forecast_log f JOIN target_bars b ON b.series_id = f.series_id AND trade_date = forecast_date
WHERE is_latest AND predicted_high IS NOT NULL AND predicted_low IS NOT NULL AND direction IN ('UP', 'DOWN')
GROUP BY f.series_id, month_start
