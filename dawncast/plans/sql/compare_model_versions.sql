-- The delivered models without and with the hybrid direction model.
-- uses: score_stored_models
WITH losses AS (
    SELECT series_id, trade_date, unnest(['high', 'low', 'direction']) AS target,
           unnest([abs(high_error), abs(low_error), (pred_direction <> actual_direction)::DOUBLE]) AS base,
           unnest([abs(high_error), abs(low_error), ((served_prob > 0.5)::INT <> actual_direction)::DOUBLE]) AS later
    FROM (
        SELECT *, coalesce(if(legacy_mode, NULL, hybrid_direction_prob), pred_direction_prob) AS served_prob
        FROM score_stored_models JOIN series_setup USING (series_id)
    )
), by_series AS (
    SELECT target, series_id, count(*) AS n_rows, avg(base) AS base_loss, avg(later) AS new_loss,
           count(*) FILTER (later < base) AS n_better, count(*) FILTER (later > base) AS n_worse
    FROM losses
    GROUP BY target, series_id
), pooled AS (
    SELECT target, count(*) AS n_days, avg(change) AS pooled_change,
           stddev_samp(change) / sqrt(count(*)) AS standard_error
    FROM (SELECT target, avg(later - base) AS change FROM losses GROUP BY target, trade_date)
    GROUP BY target
)
SELECT by_series.*, pooled_change, standard_error,
       CASE WHEN n_days < 20 OR abs(pooled_change) <= 2 * standard_error THEN 'undecided'
            WHEN pooled_change > 0 THEN 'worse' ELSE 'better' END AS verdict
FROM by_series JOIN pooled USING (target)
