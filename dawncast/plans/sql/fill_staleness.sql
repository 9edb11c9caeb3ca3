-- uses: align_market_history, history_bars, roles
WITH aged AS (
    SELECT a.series_id, role, a.trade_date, (a.trade_date - b.trade_date)::INT AS age
    FROM (SELECT series_id, trade_date, role, instrument_id FROM align_market_history JOIN roles USING (series_id)) a
    ASOF JOIN (FROM history_bars WHERE close_price IS NOT NULL) b
        ON a.instrument_id = b.instrument_id AND a.trade_date >= b.trade_date
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, role ORDER BY trade_date)
            - row_number() OVER (PARTITION BY series_id, role, age > 0 ORDER BY trade_date) AS run
    FROM aged
), measured AS (
    SELECT *, count(*) FILTER (age > 0) OVER (PARTITION BY series_id, role, run) AS run_length FROM numbered
)
SELECT series_id, role, count(*) AS n_rows, count(*) FILTER (age > 0) AS n_filled, max(run_length) AS longest_fill,
       max(age) AS max_age_days, arg_max(age, trade_date) AS last_age_days
FROM measured
GROUP BY series_id, role
