-- uses: closes
SELECT instrument_id, trade_date AS last_date, close_price AS last_close,
       lag(trade_date, 1, trade_date) OVER days AS prev_date,
       lag(close_price, 1, close_price) OVER days AS prev_close,
       (last_close - prev_close) / nullif(prev_close, 0) AS change_pct,
       (DATE '2025-06-30' - trade_date)::INT AS age_days
FROM closes
WHERE trade_date < DATE '2025-06-30'
WINDOW days AS (PARTITION BY instrument_id ORDER BY trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY instrument_id)
