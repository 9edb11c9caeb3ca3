-- The bars of the training history.
-- uses: bars
SELECT * FROM bars WHERE trade_date >= DATE '2025-06-30' - 1125 AND trade_date < DATE '2025-06-30'
