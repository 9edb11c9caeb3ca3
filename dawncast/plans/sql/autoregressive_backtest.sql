-- uses: build_training_table
WITH pairs AS (
    SELECT series_id, row_number() OVER days AS n, lag(idx_change_pct) OVER days AS earlier, idx_change_pct AS later,
           lead(idx_change_pct) OVER days AS actual
    FROM build_training_table
    WINDOW days AS (PARTITION BY series_id ORDER BY trade_date)
), calls AS (
    SELECT series_id, today.actual,
           regr_intercept(past.later, past.earlier) + regr_slope(past.later, past.earlier) * today.later AS forecast
    FROM pairs today JOIN pairs past USING (series_id)
    WHERE past.n <= today.n AND today.n >= 50 AND today.actual IS NOT NULL
    GROUP BY series_id, today.n, today.later, today.actual
    HAVING min(past.earlier) < max(past.earlier)
)
SELECT series_id, count(*) AS n_calls, avg(((forecast > 0) = (actual > 0))::INT) AS accuracy,
       avg(abs(actual - forecast)) AS mae, avg(abs(actual)) AS flat_mae
FROM calls
GROUP BY series_id
