-- uses: scored_history
SELECT series_id, member_no, count(*) AS n_rows,
       count(*) FILTER (actual_direction = 0 AND pred_direction = 0) AS tn,
       count(*) FILTER (actual_direction = 0 AND pred_direction = 1) AS fp,
       count(*) FILTER (actual_direction = 1 AND pred_direction = 0) AS fn,
       count(*) FILTER (actual_direction = 1 AND pred_direction = 1) AS tp,
       (tp + tn) / n_rows AS accuracy, tp / greatest(tp + fp, 1) AS precision_up, tp / greatest(tp + fn, 1) AS recall_up
FROM scored_history
GROUP BY series_id, member_no
