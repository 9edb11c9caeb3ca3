-- uses: scored_history
WITH ranges AS (
    SELECT member_no, actual_direction, if(count(DISTINCT pred_direction_prob) = 1, 0.5, 0) AS margin,
           min(pred_direction_prob) - margin AS lo, max(pred_direction_prob) + margin AS hi
    FROM scored_history GROUP BY member_no, actual_direction
), counts AS (
    SELECT member_no, actual_direction, least(floor((pred_direction_prob - lo) / (hi - lo) * 30), 29)::INT AS bin_no,
           count(*) AS n
    FROM scored_history JOIN ranges USING (member_no, actual_direction)
    GROUP BY member_no, actual_direction, bin_no
)
SELECT member_no, actual_direction, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (member_no, actual_direction, bin_no)
