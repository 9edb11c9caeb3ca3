-- The fifteen price features as known at each aligned row's close, and the target's bar.
-- uses: align_market_history
WITH levels AS (
    SELECT a.*, if(vix_id IS NULL, 20, vix_close) AS vix, if(fxi_id IS NULL, 40, fxi_close) AS fxi
    FROM align_market_history a JOIN series_setup USING (series_id)
), changes AS (
    SELECT *, list(idx_close) OVER days AS so_far,
           idx_close / nullif(lag(idx_close) OVER days, 0) - 1 AS idx_change_pct,
           spx_close / nullif(lag(spx_close) OVER days, 0) - 1 AS spx_change_pct,
           ndx_close / nullif(lag(ndx_close) OVER days, 0) - 1 AS ndx_change_pct,
           usdcnh_close / nullif(lag(usdcnh_close) OVER days, 0) - 1 AS usdcnh_change_pct,
           vix / nullif(lag(vix) OVER days, 0) - 1 AS vix_change_pct,
           fxi / nullif(lag(fxi) OVER days, 0) - 1 AS fxi_change_pct
    FROM levels
    WINDOW days AS (PARTITION BY series_id ORDER BY trade_date)
)
SELECT series_id, trade_date, idx_close AS idx_prev_close, idx_change_pct,
       list_reduce(so_far, lambda e, x: e + (x - e) * 2 / 21) AS idx_ema20,
       CASE WHEN len(so_far) >= 5 THEN list_avg(so_far[-5:]) END AS idx_ma5,
       CASE WHEN count(idx_change_pct) OVER ten = 10 THEN stddev_samp(idx_change_pct) OVER ten END AS idx_volatility,
       spx_close, spx_change_pct, ndx_close, ndx_change_pct, usdcnh_close AS usdcnh, usdcnh_change_pct,
       vix, vix_change_pct, fxi AS fxi_close, fxi_change_pct,
       {'open': idx_open, 'high': idx_high, 'low': idx_low, 'close': idx_close} AS bar
FROM changes
WINDOW ten AS (PARTITION BY series_id ORDER BY trade_date ROWS 9 PRECEDING)
