-- uses: signal_factors
SELECT series_id, trade_date,
       count(*) FILTER (side = 'bullish') AS bullish_count,
       count(*) FILTER (side = 'bearish') AS bearish_count,
       count(*) FILTER (side = 'neutral') AS neutral_count,
       count(*) AS total_factors,
       bullish_count - bearish_count AS diffusion,
       CASE sign(diffusion) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'NEUTRAL' END AS diffusion_direction,
       sum(if(side = 'neutral', 0, sign(signal) * weight)) / sum(weight) AS weighted_diffusion,
       least(1, coalesce(avg(abs(signal)) FILTER (side <> 'neutral'), 0) / 0.01) AS strength,
       coalesce(list(label ORDER BY factor_no) FILTER (side = 'bullish'), []) AS bullish_factors,
       coalesce(list(label ORDER BY factor_no) FILTER (side = 'bearish'), []) AS bearish_factors
FROM signal_factors
GROUP BY series_id, trade_date
