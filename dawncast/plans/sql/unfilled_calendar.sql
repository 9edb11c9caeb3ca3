-- Every date on which any of a series' instruments has a bar, with each role's bar of that date.
-- uses: bars, roles
SELECT s.series_id, d.trade_date,
       i.open_price AS idx_open, i.high_price AS idx_high, i.low_price AS idx_low,
       i.close_price AS idx_close, i.volume AS idx_volume,
       p.open_price AS spx_open, p.high_price AS spx_high, p.low_price AS spx_low,
       p.close_price AS spx_close, p.volume AS spx_volume,
       n.open_price AS ndx_open, n.high_price AS ndx_high, n.low_price AS ndx_low,
       n.close_price AS ndx_close, n.volume AS ndx_volume,
       u.open_price AS usdcnh_open, u.high_price AS usdcnh_high, u.low_price AS usdcnh_low,
       u.close_price AS usdcnh_close, u.volume AS usdcnh_volume,
       v.open_price AS vix_open, v.high_price AS vix_high, v.low_price AS vix_low,
       v.close_price AS vix_close, v.volume AS vix_volume,
       f.open_price AS fxi_open, f.high_price AS fxi_high, f.low_price AS fxi_low,
       f.close_price AS fxi_close, f.volume AS fxi_volume
FROM (SELECT DISTINCT series_id, trade_date FROM roles JOIN bars USING (instrument_id)) d
JOIN series_setup s ON s.series_id = d.series_id
LEFT JOIN bars i ON i.instrument_id = idx_id AND i.trade_date = d.trade_date
LEFT JOIN bars p ON p.instrument_id = spx_id AND p.trade_date = d.trade_date
LEFT JOIN bars n ON n.instrument_id = ndx_id AND n.trade_date = d.trade_date
LEFT JOIN bars u ON u.instrument_id = usdcnh_id AND u.trade_date = d.trade_date
LEFT JOIN bars v ON v.instrument_id = vix_id AND v.trade_date = d.trade_date
LEFT JOIN bars f ON f.instrument_id = fxi_id AND f.trade_date = d.trade_date
