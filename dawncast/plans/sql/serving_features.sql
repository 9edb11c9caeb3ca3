-- uses: serving_frames
SELECT series_id, as_of, n_rows, last_date,
       idx[-1] AS idx_prev_close, idx[-1] / nullif(idx[earlier], 0) - 1 AS idx_change_pct,
       list_reduce(idx, lambda e, x: e + (x - e) * 2 / 21) AS idx_ema20,
       CASE WHEN n_rows >= 5 THEN list_avg(idx[-5:]) END AS idx_ma5,
       CASE WHEN list_count(changes[-10:]) = 10 THEN list_stddev_samp(changes[-10:]) END AS idx_volatility,
       spx[-1] AS spx_close, spx[-1] / nullif(spx[earlier], 0) - 1 AS spx_change_pct,
       ndx[-1] AS ndx_close, ndx[-1] / nullif(ndx[earlier], 0) - 1 AS ndx_change_pct,
       cnh[-1] AS usdcnh, cnh[-1] / nullif(cnh[earlier], 0) - 1 AS usdcnh_change_pct,
       fear[-1] AS vix, fear[-1] / nullif(fear[earlier], 0) - 1 AS vix_change_pct,
       fxi[-1] AS fxi_close, fxi[-1] / nullif(fxi[earlier], 0) - 1 AS fxi_change_pct,
       (isodow(as_of) - 1)::INT AS day_of_week
FROM (SELECT *, greatest(n_rows - 1, 1) AS earlier FROM serving_frames)
