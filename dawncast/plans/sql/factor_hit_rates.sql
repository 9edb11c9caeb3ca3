-- uses: signal_factors, feature_rows=build_training_table
SELECT factor, year(trade_date)::INT AS trade_year,
       count(*) FILTER (side = 'bullish') AS n_bullish,
       count(*) FILTER (side = 'bearish') AS n_bearish,
       count(*) FILTER (side = 'neutral') AS n_neutral,
       count(*) FILTER (side = 'bullish' AND direction = 1 OR side = 'bearish' AND direction = 0) AS n_hits,
       n_hits / nullif(n_bullish + n_bearish, 0) AS hit_rate
FROM signal_factors JOIN feature_rows USING (series_id, trade_date)
GROUP BY factor, trade_year
