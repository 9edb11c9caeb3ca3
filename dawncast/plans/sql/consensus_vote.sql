-- uses: read_forecast_log
SELECT log_id, series_id, forecast_date,
       if(direction IN ('UP', 'DOWN'), direction, NULL) AS tree_vote,
       if(gru_available AND gru_direction IN ('UP', 'DOWN'), gru_direction, NULL) AS gru_vote,
       if(arima_available AND arima_direction IN ('UP', 'DOWN'), arima_direction, NULL) AS arima_vote,
       CASE sign(diffusion) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' END AS diffusion_vote,
       len(list_filter([tree_vote, gru_vote, arima_vote, diffusion_vote], lambda v: v = 'UP'))::INT AS up_votes,
       len(list_filter([tree_vote, gru_vote, arima_vote, diffusion_vote], lambda v: v = 'DOWN'))::INT AS down_votes,
       CASE sign(up_votes - down_votes) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'MIXED' END AS consensus,
       if(consensus = 'MIXED', 'none', ['weak', 'weak', 'confident', 'strong'][greatest(up_votes, down_votes)]) AS strength,
       100 * CASE tree_vote WHEN 'UP' THEN model_prob WHEN 'DOWN' THEN 1 - model_prob ELSE 0 END AS tree_certainty,
       100 * CASE gru_vote WHEN 'UP' THEN gru_prob WHEN 'DOWN' THEN 1 - gru_prob ELSE 0 END AS gru_certainty,
       100 * CASE arima_vote WHEN 'UP' THEN arima_prob WHEN 'DOWN' THEN 1 - arima_prob ELSE 0 END AS arima_certainty
FROM read_forecast_log
