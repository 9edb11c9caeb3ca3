-- uses: forecast_replay, target_bars
SELECT volatility_regime, direction, count(*) AS n_forecasts,
       avg((high_price <= predicted_high)::INT) AS high_held, avg((low_price >= predicted_low)::INT) AS low_held,
       avg((high_price <= predicted_high AND low_price >= predicted_low)::INT) AS range_held,
       avg((direction = outcome)::INT) AS accuracy
FROM forecast_replay f JOIN target_bars b ON b.series_id = f.series_id AND trade_date = as_of
GROUP BY volatility_regime, direction
