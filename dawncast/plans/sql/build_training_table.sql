-- uses: closing_features
SELECT * FROM (
    SELECT series_id, trade_date,
           lag(COLUMNS(* EXCLUDE (series_id, trade_date, bar))) OVER (PARTITION BY series_id ORDER BY trade_date),
           (isodow(trade_date) - 1)::INT AS day_of_week,
           bar.open AS idx_open,
           (bar.high - bar.open) / nullif(bar.open, 0) * 100 AS high_pct,
           (bar.low - bar.open) / nullif(bar.open, 0) * 100 AS low_pct,
           (bar.close > bar.open)::INT AS direction
    FROM closing_features
)
WHERE COLUMNS(*) IS NOT NULL
