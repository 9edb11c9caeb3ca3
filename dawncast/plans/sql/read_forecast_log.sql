WITH objects AS (
    SELECT log_id, series_id, if(json_valid(log_line), log_line, 'null') AS line FROM forecast_log
), fields AS (
    SELECT log_id, series_id, line, unnest(json_keys(line)) AS name FROM objects WHERE json_type(line) = 'OBJECT'
), typed AS (
    SELECT *, json_extract_string(line, '/' || name) AS content, json_type(line, '/' || name) AS kind,
           kind = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(json_extract(line, '/' || name), '$[*]')) AS is_texts
    FROM fields
), by_type AS (
    SELECT log_id, series_id,
           map(list(name), list(if(kind = 'VARCHAR', content, NULL))) AS texts,
           map(list(name), list(if(kind IN ('DOUBLE', 'BIGINT', 'UBIGINT'), content, NULL)::DOUBLE)) AS numbers,
           map(list(name), list(try_cast(if(kind IN ('BIGINT', 'UBIGINT'), content, NULL) AS BIGINT))) AS integers,
           map(list(name), list(if(kind = 'BOOLEAN', content, NULL)::BOOLEAN)) AS flags,
           map(list(name), list(from_json(if(is_texts, content, NULL), '["VARCHAR"]'))) AS lists
    FROM typed GROUP BY log_id, series_id
), dated AS (
    SELECT *, try_cast(texts['date'] AS DATE) AS forecast_date,
           try_cast(texts['prediction_time'] AS TIMESTAMP) AS prediction_time
    FROM by_type
    WHERE regexp_full_match(texts['date'], '\d{4}-\d\d-\d\d')
      AND regexp_full_match(texts['prediction_time'], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
)
SELECT log_id, series_id, forecast_date, prediction_time,
       if(numbers['direction_prob'] IS NOT NULL AND numbers['model_prob'] IS NULL, 'old', 'current') AS layout,
       row_number() OVER (PARTITION BY series_id, forecast_date ORDER BY prediction_time DESC, log_id DESC) = 1 AS is_latest,
       numbers['reference_price'] AS reference_price,
       numbers['predicted_high_pct'] AS predicted_high_pct,
       numbers['predicted_low_pct'] AS predicted_low_pct,
       integers['predicted_high'] AS predicted_high,
       integers['predicted_low'] AS predicted_low,
       integers['predicted_range'] AS predicted_range,
       numbers['predicted_range_pct'] AS predicted_range_pct,
       coalesce(numbers['model_prob'], numbers['direction_prob']) AS model_prob,
       texts['direction'] AS direction,
       numbers['confidence'] AS confidence,
       integers['diffusion'] AS diffusion,
       integers['bullish_count'] AS bullish_count,
       integers['bearish_count'] AS bearish_count,
       integers['total_factors'] AS total_factors,
       lists['bullish_factors'] AS bullish_factors,
       lists['bearish_factors'] AS bearish_factors,
       flags['model_diffusion_agree'] AS model_diffusion_agree,
       texts['volatility_regime'] AS volatility_regime,
       numbers['volatility_multiplier'] AS volatility_multiplier,
       numbers['volatility_ratio'] AS volatility_ratio,
       texts['gap_adjustment'] AS gap_adjustment,
       numbers['gap_high_adj'] AS gap_high_adj,
       numbers['gap_low_adj'] AS gap_low_adj,
       texts['model_type'] AS model_type,
       numbers['gru_prob'] AS gru_prob,
       texts['gru_direction'] AS gru_direction,
       flags['gru_available'] AS gru_available,
       numbers['arima_prob'] AS arima_prob,
       texts['arima_direction'] AS arima_direction,
       flags['arima_available'] AS arima_available
FROM dated
WHERE forecast_date IS NOT NULL AND prediction_time IS NOT NULL
