-- Every stored tree walked for every feature row.
-- uses: feature_rows=build_training_table
WITH RECURSIVE cells AS (
    UNPIVOT (SELECT series_id, trade_date, COLUMNS('^(idx|spx|ndx|usdcnh|vix|fxi|day_of)') FROM feature_rows)
    ON COLUMNS(* EXCLUDE (series_id, trade_date)) INTO NAME feature VALUE value
), places AS (
    SELECT tree_id, model_name, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
    FROM stored_trees
), walks AS (
    SELECT series_id, trade_date, unnest((SELECT list(tree_id) FROM stored_trees)) AS tree_id, 0 AS place
    FROM feature_rows
    UNION ALL
    SELECT w.series_id, w.trade_date, w.tree_id,
           CASE WHEN value IS NULL THEN if_null WHEN value < threshold THEN if_less ELSE if_not_less END
    FROM walks w
    JOIN places p ON p.tree_id = w.tree_id AND p.place = w.place AND leaf IS NULL
    LEFT JOIN cells c ON c.series_id = w.series_id AND c.trade_date = w.trade_date AND c.feature = p.feature
)
SELECT series_id, trade_date,
       sum(leaf ORDER BY tree_id) FILTER (model_name = 'range_high') AS pred_high_pct,
       sum(leaf ORDER BY tree_id) FILTER (model_name = 'range_low') AS pred_low_pct,
       1 / (1 + exp(-sum(leaf) FILTER (model_name = 'direction'))) AS pred_direction_prob,
       1 / (1 + exp(-sum(leaf) FILTER (model_name = 'direction_hybrid'))) AS hybrid_direction_prob
FROM walks JOIN places USING (tree_id, place)
WHERE leaf IS NOT NULL
GROUP BY series_id, trade_date
