-- uses: walk_forward_folds, build_training_table
SELECT series_id, fold, trade_date, (row_number() OVER (PARTITION BY series_id, fold ORDER BY trade_date))::INT AS row_no,
       CASE WHEN row_no <= n_train * 4 // 5 THEN 'fit' WHEN trade_date < train_end THEN 'validate' ELSE 'test' END AS split
FROM walk_forward_folds JOIN build_training_table USING (series_id)
WHERE trade_date < test_end
