-- The volatility regime of each serving frame.
-- uses: serving_frames
SELECT series_id, as_of, list_stddev_samp(changes[-10:]) AS recent_vol, list_stddev_samp(changes) AS overall_vol,
       if(list_count(changes[-10:]) = list_count(changes), 1, coalesce(recent_vol / nullif(overall_vol, 0), 1))
           AS volatility_ratio,
       CASE WHEN volatility_ratio < 0.7 THEN 'LOW' WHEN volatility_ratio < 1 THEN 'NORMAL'
            WHEN volatility_ratio < 1.5 THEN 'HIGH' ELSE 'EXTREME' END AS volatility_regime,
       CASE volatility_regime WHEN 'LOW' THEN 0.85 WHEN 'NORMAL' THEN 1 WHEN 'HIGH' THEN 1.2 ELSE 1.5 END::DOUBLE
           AS volatility_multiplier
FROM serving_frames
