-- uses: forecast_days=next_forecast_days, frame_forecasts
SELECT series_id, as_of, reference_price, predicted_high_pct, predicted_low_pct, predicted_high, predicted_low,
       model_prob, direction, confidence, diffusion, volatility_regime
FROM frame_forecasts
