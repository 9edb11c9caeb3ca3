-- uses: unfilled_calendar, bar_coverage
SELECT * FROM (
    SELECT series_id, trade_date,
           last_value(COLUMNS(* EXCLUDE (series_id, trade_date)) IGNORE NULLS)
               OVER (PARTITION BY series_id ORDER BY trade_date)
    FROM unfilled_calendar
    WHERE trade_date >= DATE '2025-06-30' - 1125 AND trade_date < DATE '2025-06-30'
      AND series_id NOT IN (SELECT series_id FROM bar_coverage WHERE status = 'empty')
)
WHERE idx_close IS NOT NULL
