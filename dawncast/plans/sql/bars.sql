-- The latest download of each instrument and date, non-finite values made null.
SELECT instrument_id, trade_date,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       fetched_at
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY fetched_at DESC) = 1
