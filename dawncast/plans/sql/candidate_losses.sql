-- Every weight triple's loss on every complete day: the absolute error, or 1 for a wrong direction.
-- uses: scored_history
WITH long AS (
    SELECT series_id, trade_date, member_no, unnest(['high', 'low', 'direction']) AS target,
           unnest([actual_high_pct, actual_low_pct, actual_direction]) AS actual,
           unnest([pred_high_pct, pred_low_pct, pred_direction_prob]) AS predicted
    FROM scored_history WHERE member_no IN (1, 2, 3)
), days AS (
    SELECT series_id, trade_date, target, actual, list(predicted ORDER BY member_no) AS x
    FROM long GROUP BY series_id, trade_date, target, actual HAVING count(*) = 3
)
SELECT series_id, trade_date, target, a, b, 20 - a - b AS c, a * x[1] + b * x[2] + c * x[3] AS weighted,
       abs(actual - if(target = 'direction', (weighted > 10)::INT, weighted / 20)) AS loss,
       abs(actual - if(target = 'direction', (x[1] > 0.5)::INT, x[1])) AS base_loss
FROM (SELECT *, unnest(range(4, 14)) AS b FROM (SELECT *, unnest(range(4, 14)) AS a FROM days))
WHERE c BETWEEN 2 AND 11
