-- uses: scored_history
SELECT series_id, member_no, threshold, count(*) AS n_rows, count(*) FILTER (correct) AS n_correct,
       n_correct / n_rows AS accuracy
FROM (SELECT *, unnest([0.3, 0.5, 0.7])::DOUBLE AS threshold FROM scored_history)
WHERE confidence >= threshold
GROUP BY series_id, member_no, threshold
