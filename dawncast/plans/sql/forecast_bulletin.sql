-- All columns but the laid-out message.
-- uses: read_forecast_log, consensus_vote
SELECT log_id, f.series_id,
       f.forecast_date + CASE isodow(f.forecast_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS session_date,
       strftime(session_date, '%A %-d %b %Y') AS session_text,
       if(isodow(f.forecast_date) IN (6, 7, 1), 'Fri', strftime(f.forecast_date, '%a')) AS reference_day,
       format('{:,}', predicted_high) AS high_text, format('{:,}', predicted_low) AS low_text,
       format('{:,} pts', predicted_range) AS range_text,
       format('{} ({}↑ vs {}↓)', consensus, up_votes, down_votes) AS vote_text,
       coalesce(list_aggregate(bullish_factors, 'string_agg', ', '), 'None') AS bullish_text,
       coalesce(list_aggregate(bearish_factors, 'string_agg', ', '), 'None') AS bearish_text
FROM read_forecast_log f JOIN consensus_vote USING (log_id)
