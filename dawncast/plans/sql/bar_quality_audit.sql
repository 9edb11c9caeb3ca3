-- uses: bars
WITH versions AS (
    SELECT instrument_id, trade_date, count(*) AS n, count(DISTINCT close_price) FILTER (isfinite(close_price)) AS n_closes
    FROM daily_bars GROUP BY instrument_id, trade_date
), moves AS (
    SELECT instrument_id, trade_date,
           close_price / lag(close_price) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS growth
    FROM bars WHERE close_price > 0
)
SELECT instrument_id, sum(n)::BIGINT AS n_rows, count(*) AS n_bars, count(*) FILTER (n_closes > 1) AS n_restated,
       count(*) FILTER (open_price + high_price + low_price + close_price IS NULL) AS n_incomplete,
       count(*) FILTER (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0) AS n_non_positive,
       count(*) FILTER (high_price < low_price) AS n_inverted, count(*) FILTER (growth >= 2 OR growth <= 0.5) AS n_jumps
FROM bars JOIN versions USING (instrument_id, trade_date) LEFT JOIN moves USING (instrument_id, trade_date)
GROUP BY instrument_id
