-- uses: closes
SELECT * EXCLUDE (so_far), list_reduce(so_far, lambda e, x: e + (x - e) * 2 / 21) AS ema20
FROM (SELECT *, list(close_price) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS so_far FROM closes)
