-- uses: training_cells
WITH parted AS (
    SELECT *, if(row_number() OVER (own ORDER BY trade_date) <= count(*) OVER own * 4 // 5, 'fit', 'validate') AS split
    FROM training_cells
    WHERE feature_no IS NOT NULL
    WINDOW own AS (PARTITION BY series_id, column_name)
), scalers AS (
    SELECT series_id, column_name, favg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM parted WHERE split = 'fit' GROUP BY series_id, column_name
)
SELECT * FROM (
    SELECT series_id, trade_date, split, column_name, (value - center) / spread AS scaled
    FROM parted JOIN scalers USING (series_id, column_name)
) PIVOT (any_value(scaled) FOR column_name IN (
    'idx_prev_close', 'idx_change_pct', 'idx_ema20', 'idx_ma5', 'idx_volatility', 'spx_close', 'spx_change_pct',
    'ndx_close', 'ndx_change_pct', 'usdcnh', 'usdcnh_change_pct', 'vix', 'vix_change_pct', 'fxi_close',
    'fxi_change_pct', 'day_of_week'
))
