-- uses: range_residuals
WITH ranges AS (
    SELECT member_no, target, if(count(DISTINCT residual) = 1, 0.5, 0) AS margin,
           min(residual) - margin AS lo, max(residual) + margin AS hi, avg(residual) AS mean_residual
    FROM range_residuals GROUP BY member_no, target
), counts AS (
    SELECT member_no, target, least(floor((residual - lo) / (hi - lo) * 50), 49)::INT AS bin_no, count(*) AS n
    FROM range_residuals JOIN ranges USING (member_no, target)
    GROUP BY member_no, target, bin_no
)
SELECT member_no, target, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
       coalesce(n, 0) AS n_rows, mean_residual
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (member_no, target, bin_no)
