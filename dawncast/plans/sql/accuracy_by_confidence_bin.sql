-- uses: scored_history
SELECT series_id, member_no, bin_no, bin_low, bin_high, count(*) FILTER (inside) AS n_rows,
       coalesce(avg(correct::INT) FILTER (inside), 0) AS accuracy
FROM (
    SELECT *, bin_no * 0.1::DOUBLE AS bin_low, (bin_no + 1) * 0.1::DOUBLE AS bin_high,
           confidence >= bin_low AND confidence < bin_high AS inside
    FROM (SELECT *, unnest(range(10))::INT AS bin_no FROM scored_history)
)
GROUP BY series_id, member_no, bin_no, bin_low, bin_high
