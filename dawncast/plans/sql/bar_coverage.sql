-- uses: history_bars, roles
SELECT series_id, role, roles.instrument_id,
       count(trade_date) AS n_bars,
       count(trade_date) FILTER (open_price + high_price + low_price + close_price IS NULL) AS n_incomplete,
       min(trade_date) AS first_date,
       max(trade_date) AS last_date,
       CASE WHEN roles.instrument_id IS NULL THEN 'not_used' WHEN n_bars = 0 THEN 'empty' ELSE 'ok' END AS status
FROM roles LEFT JOIN history_bars b ON b.instrument_id = roles.instrument_id
GROUP BY series_id, role, roles.instrument_id
