-- The first weekday after each series' latest bar.
-- uses: roles
SELECT series_id, max(trade_date) + CASE isodow(max(trade_date)) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS as_of
FROM roles JOIN daily_bars USING (instrument_id)
GROUP BY series_id
