-- uses: bars, ingest_bar_files
WITH taken AS (
    SELECT f.* EXCLUDE (file_id),
           CASE WHEN s.fetched_at IS NULL THEN 'inserted'
                WHEN [f.open_price, f.high_price, f.low_price, f.close_price, f.volume]
                     IS DISTINCT FROM [s.open_price, s.high_price, s.low_price, s.close_price, s.volume] THEN 'updated'
                ELSE 'confirmed' END AS action
    FROM ingest_bar_files f LEFT JOIN bars s ON s.instrument_id = f.instrument_id AND s.trade_date = f.trade_date
    WHERE s.fetched_at IS NULL OR f.fetched_at > s.fetched_at
)
SELECT * FROM taken
UNION ALL
SELECT *, 'kept' FROM bars ANTI JOIN taken USING (instrument_id, trade_date)
