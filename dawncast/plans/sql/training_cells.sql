-- The training table with one row per value. Features are numbered 1 to 16; targets have no number.
-- uses: build_training_table
SELECT series_id, trade_date, column_name, value,
       list_position(['idx_prev_close', 'idx_change_pct', 'idx_ema20', 'idx_ma5', 'idx_volatility', 'spx_close',
                      'spx_change_pct', 'ndx_close', 'ndx_change_pct', 'usdcnh', 'usdcnh_change_pct', 'vix',
                      'vix_change_pct', 'fxi_close', 'fxi_change_pct', 'day_of_week'], column_name) AS feature_no
FROM (UNPIVOT build_training_table ON COLUMNS(* EXCLUDE (series_id, trade_date, idx_open)) INTO NAME column_name VALUE value)
