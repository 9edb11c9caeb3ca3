-- Each series' target bars that can settle a forecast.
-- uses: bars
SELECT series_id, trade_date, open_price, high_price, low_price, close_price,
       if(close_price > open_price, 'UP', 'DOWN') AS outcome
FROM series_setup JOIN bars ON instrument_id = idx_id
WHERE open_price <> 0 AND high_price + low_price + close_price IS NOT NULL
