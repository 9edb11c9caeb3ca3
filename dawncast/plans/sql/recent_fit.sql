-- uses: range_residuals
SELECT series_id, member_no, target, trade_date, (row_number() OVER (own ORDER BY trade_date DESC))::INT AS recency,
       actual, predicted, residual,
       if(target = 'high', max(greatest(actual, predicted)) OVER own, min(least(actual, predicted)) OVER own) AS axis_limit
FROM range_residuals
WINDOW own AS (PARTITION BY series_id, member_no, target)
QUALIFY recency <= 100
