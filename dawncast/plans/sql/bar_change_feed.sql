-- uses: bars, upsert_bar_store
SELECT instrument_id, trade_date, action, merged.* EXCLUDE (instrument_id, trade_date, action),
       bars.open_price AS old_open_price, bars.high_price AS old_high_price, bars.low_price AS old_low_price,
       bars.close_price AS old_close_price, bars.volume AS old_volume, bars.fetched_at AS old_fetched_at
FROM upsert_bar_store merged LEFT JOIN bars USING (instrument_id, trade_date)
WHERE action IN ('inserted', 'updated')
