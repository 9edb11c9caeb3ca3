-- uses: build_training_table
WITH RECURSIVE ends AS (
    SELECT series_id, 1 AS fold, (min(trade_date) + INTERVAL 18 MONTH)::DATE AS train_end, max(trade_date) AS last_date
    FROM build_training_table GROUP BY series_id
    UNION ALL
    SELECT series_id, fold + 1, (train_end + INTERVAL 1 MONTH)::DATE, last_date FROM ends WHERE train_end < last_date
), folds AS (
    SELECT *, (train_end + INTERVAL 1 MONTH)::DATE AS test_end FROM ends WHERE test_end <= last_date
)
SELECT series_id, fold, train_end, test_end,
       count(*) FILTER (trade_date < train_end) AS n_train, count(*) FILTER (trade_date >= train_end) AS n_test,
       min(trade_date) AS train_first, max(trade_date) FILTER (trade_date < train_end) AS train_last,
       min(trade_date) FILTER (trade_date >= train_end) AS test_first, max(trade_date) AS test_last
FROM folds JOIN build_training_table USING (series_id)
WHERE trade_date < test_end
GROUP BY series_id, fold, train_end, test_end
HAVING n_test > 0
