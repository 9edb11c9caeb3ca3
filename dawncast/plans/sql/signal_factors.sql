-- uses: feature_rows=build_training_table
WITH listed AS (
    SELECT series_id, trade_date, vix, vix_change_pct,
           unnest(['EMA20', 'MA5', 'Momentum', 'FXI', 'SPX', 'NDX', 'CNH', 'VIX_Level', 'VIX_Chg']) AS factor,
           unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS factor_no,
           unnest([if(idx_ema20 > 0, (idx_prev_close - idx_ema20) / nullif(idx_ema20, 0), NULL),
                   if(idx_ma5 > 0, (idx_prev_close - idx_ma5) / nullif(idx_ma5, 0), NULL),
                   idx_change_pct, fxi_change_pct, spx_change_pct, ndx_change_pct, -usdcnh_change_pct,
                   (20 - vix) / 20, -vix_change_pct]) AS signal,
           unnest([0.12, 0.08, 0.08, 0.20, 0.12, 0.10, 0.10, 0.10, 0.10])::DOUBLE AS weight
    FROM feature_rows
)
SELECT * EXCLUDE (vix, vix_change_pct),
       CASE WHEN abs(signal) < 0.001 THEN 'neutral' WHEN signal > 0 THEN 'bullish' ELSE 'bearish' END AS side,
       CASE WHEN side = 'neutral' THEN NULL
            WHEN factor_no <= 2 THEN if(side = 'bullish', '>', '<') || factor
            WHEN factor_no <= 7 THEN printf('%s%+.1f%%', replace(factor, 'Momentum', 'IDX'), 100 * signal)
            WHEN factor_no = 8 THEN printf('VIX=%.0f', round_even(vix, 0))
            ELSE printf('VIX%+.1f%%', 100 * vix_change_pct) END AS label
FROM listed
WHERE signal IS NOT NULL
