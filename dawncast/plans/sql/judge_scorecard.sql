-- uses: read_forecast_log, consensus_vote, bars
SELECT strength, judge, count(*) AS n_forecasts, count(*) FILTER (said IN ('UP', 'DOWN')) AS n_calls,
       count(*) FILTER (said = outcome) AS n_correct, n_correct / nullif(n_calls, 0) AS accuracy
FROM (
    SELECT strength, if(close_price > open_price, 'UP', 'DOWN') AS outcome,
           unnest(['tree', 'gru', 'arima', 'diffusion', 'consensus']) AS judge,
           unnest([tree_vote, gru_vote, arima_vote, diffusion_vote, consensus]) AS said
    FROM consensus_vote JOIN series_setup USING (series_id) JOIN bars ON instrument_id = idx_id AND trade_date = forecast_date
    WHERE open_price <> 0 AND close_price IS NOT NULL AND log_id IN (SELECT log_id FROM read_forecast_log WHERE is_latest)
)
GROUP BY strength, judge
