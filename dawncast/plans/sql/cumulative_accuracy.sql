-- uses: scored_history
SELECT series_id, member_no, trade_date, count(*) OVER so_far AS cum_count,
       count(*) FILTER (correct) OVER so_far AS cum_correct, cum_correct / cum_count AS cum_accuracy
FROM scored_history
WINDOW so_far AS (PARTITION BY series_id, member_no ORDER BY trade_date)
