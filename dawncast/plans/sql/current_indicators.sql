-- uses: rolling_indicators, exponential_average
SELECT instrument_id, count(*) OVER (PARTITION BY instrument_id) AS n_closes, trade_date AS last_date,
       r.close_price, change_pct, ma5, volatility, ema20
FROM rolling_indicators r JOIN exponential_average USING (instrument_id, trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY instrument_id)
