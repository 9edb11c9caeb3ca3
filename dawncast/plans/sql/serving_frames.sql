-- Each forecast day's frame, filled from its own 30 days alone, as one list of closes per role.
-- uses: forecast_days=default_forecast_days, unfilled_calendar
WITH filled AS (
    SELECT series_id, as_of, trade_date,
           last_value(COLUMNS('_(open|high|low|close)$') IGNORE NULLS) OVER (PARTITION BY series_id, as_of ORDER BY trade_date)
    FROM (SELECT *, as_of - unnest(generate_series(1, 30))::INT AS trade_date FROM forecast_days)
    JOIN unfilled_calendar USING (series_id, trade_date)
), complete AS (
    SELECT *, idx_close / nullif(lag(idx_close) OVER (PARTITION BY series_id, as_of ORDER BY trade_date), 0) - 1 AS change
    FROM filled JOIN series_setup USING (series_id)
    WHERE idx_open + idx_high + idx_low + idx_close + spx_open + spx_high + spx_low + spx_close IS NOT NULL
      AND ndx_open + ndx_high + ndx_low + ndx_close + usdcnh_open + usdcnh_high + usdcnh_low + usdcnh_close IS NOT NULL
      AND (vix_id IS NULL OR vix_open + vix_high + vix_low + vix_close IS NOT NULL)
      AND (fxi_id IS NULL OR fxi_open + fxi_high + fxi_low + fxi_close IS NOT NULL)
)
SELECT series_id, as_of, count(*)::INT AS n_rows, max(trade_date) AS last_date,
       list(idx_close ORDER BY trade_date) AS idx, list(change ORDER BY trade_date) AS changes,
       list(spx_close ORDER BY trade_date) AS spx, list(ndx_close ORDER BY trade_date) AS ndx,
       list(usdcnh_close ORDER BY trade_date) AS cnh, list(coalesce(vix_close, 20) ORDER BY trade_date) AS fear,
       list(coalesce(fxi_close, 40) ORDER BY trade_date) AS fxi
FROM complete
GROUP BY series_id, as_of
