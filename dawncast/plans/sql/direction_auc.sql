-- The rank-sum form of the area.
-- uses: scored_history
SELECT member_no, count(*) FILTER (actual_direction = 1) AS n_up, count(*) FILTER (actual_direction = 0) AS n_down,
       coalesce((sum(mid_rank * actual_direction) - n_up * (n_up + 1) / 2) / nullif(n_up * n_down, 0), 0.5) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scored_history
    WINDOW by_score AS (PARTITION BY member_no ORDER BY pred_direction_prob)
)
GROUP BY member_no
