-- uses: training_cells
WITH scalers AS (
    SELECT generate_subscripts(inputs, 1) AS place, unnest(inputs, recursive := true)
    FROM (FROM sequence_models ORDER BY model_id DESC LIMIT 1)
), steps AS (
    SELECT series_id, trade_date, list(((value - center) / if(spread = 0, 1, spread))::FLOAT ORDER BY place) AS step
    FROM training_cells JOIN scalers ON feature = column_name
    GROUP BY series_id, trade_date
)
SELECT series_id, trade_date, min(trade_date) OVER ten AS first_date, list(step) OVER ten AS window_values
FROM steps
WINDOW ten AS (PARTITION BY series_id ORDER BY trade_date ROWS 9 PRECEDING)
QUALIFY count(*) OVER ten = 10
