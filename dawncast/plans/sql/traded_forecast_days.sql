-- Every date on which a series' target has a bar.
SELECT DISTINCT series_id, trade_date AS as_of FROM series_setup JOIN daily_bars ON instrument_id = idx_id
