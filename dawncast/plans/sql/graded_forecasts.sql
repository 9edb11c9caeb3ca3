-- uses: read_forecast_log, target_bars
SELECT f.series_id, forecast_date, log_id, direction, predicted_high, predicted_low, outcome IS NOT NULL AS graded,
       outcome AS actual_direction, direction = outcome AS correct, high_price <= predicted_high AS high_held,
       low_price >= predicted_low AS low_held
FROM read_forecast_log f LEFT JOIN target_bars b ON b.series_id = f.series_id AND trade_date = forecast_date
WHERE is_latest
