-- uses: closes
SELECT series_id, i.trade_date, i.close_price AS idx_close,
       p.close_price AS spx_close, p.trade_date AS spx_date,
       n.close_price AS ndx_close, n.trade_date AS ndx_date,
       u.close_price AS usdcnh_close, u.trade_date AS usdcnh_date,
       v.close_price AS vix_close, v.trade_date AS vix_date,
       f.close_price AS fxi_close, f.trade_date AS fxi_date
FROM series_setup
JOIN closes i ON i.instrument_id = idx_id
ASOF LEFT JOIN closes p ON p.instrument_id = spx_id AND i.trade_date >= p.trade_date
ASOF LEFT JOIN closes n ON n.instrument_id = ndx_id AND i.trade_date >= n.trade_date
ASOF LEFT JOIN closes u ON u.instrument_id = usdcnh_id AND i.trade_date >= u.trade_date
ASOF LEFT JOIN closes v ON v.instrument_id = vix_id AND i.trade_date >= v.trade_date
ASOF LEFT JOIN closes f ON f.instrument_id = fxi_id AND i.trade_date >= f.trade_date
