-- Every date of a series' training rows.
-- uses: build_training_table
SELECT series_id, trade_date AS as_of FROM build_training_table
