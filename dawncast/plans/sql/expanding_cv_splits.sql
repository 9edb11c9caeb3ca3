-- uses: build_training_table
WITH numbered AS (
    SELECT series_id, trade_date, row_number() OVER (PARTITION BY series_id ORDER BY trade_date) - 1 AS place,
           count(*) OVER (PARTITION BY series_id) AS n
    FROM build_training_table
), splits AS (
    SELECT *, n - (5 - split_no) * (n // 6) AS test_start
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS split_no FROM numbered WHERE n >= 6)
)
SELECT series_id, split_no, count(*) FILTER (place < test_start) AS n_train,
       count(*) FILTER (place >= test_start) AS n_test, max(trade_date) FILTER (place < test_start) AS train_last,
       min(trade_date) FILTER (place >= test_start) AS test_first, max(trade_date) AS test_last
FROM splits
WHERE place < test_start + n // 6
GROUP BY series_id, split_no
