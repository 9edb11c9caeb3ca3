-- uses: build_training_table
WITH fits AS (
    SELECT series_id, count(*) AS n, n >= 50 AND count(DISTINCT earlier) > 1 AS usable,
           regr_intercept(later, earlier) AS a, regr_slope(later, earlier) AS b, arg_max(later, trade_date) AS last_return
    FROM (
        SELECT series_id, trade_date, idx_change_pct AS later,
               lag(idx_change_pct) OVER (PARTITION BY series_id ORDER BY trade_date) AS earlier
        FROM build_training_table
    )
    GROUP BY series_id
)
SELECT series_id, coalesce(n, 0) AS n_returns, coalesce(usable, false) AS arima_available,
       if(usable, a, NULL) AS intercept, if(usable, b, NULL) AS slope,
       intercept + slope * last_return AS forecast_return, 1 / (1 + exp(-100 * forecast_return)) AS arima_prob,
       CASE WHEN NOT arima_available THEN 'N/A' WHEN forecast_return > 0 THEN 'UP' ELSE 'DOWN' END AS arima_direction
FROM series_setup LEFT JOIN fits USING (series_id)
