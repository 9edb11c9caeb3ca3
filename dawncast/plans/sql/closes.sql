-- The bars that have a close.
-- uses: bars
SELECT instrument_id, trade_date, close_price FROM bars WHERE close_price IS NOT NULL
