-- The recurrent model run on each series' last window, one step of one layer per recursion.
-- uses: sequence_windows
WITH RECURSIVE model AS (
    FROM sequence_models ORDER BY model_id DESC LIMIT 1
), weights AS (
    SELECT generate_subscripts(layers, 1) AS layer_no, unnest(layers, max_depth := 2) FROM model
), unrolled AS (
    -- The tape starts with the ten inputs and gains each state in turn, so a step's input lies ten places back.
    SELECT series_id, arg_max(window_values, trade_date)::DOUBLE[][] AS tape FROM sequence_windows GROUP BY series_id
    UNION ALL
    SELECT series_id, list_append(tape, list_transform(h, lambda old, i:
               old + (tanh(a[2 * len(h) + i] + b[2 * len(h) + i] / (1 + exp(-a[i] - b[i]))) - old)
                   / (1 + exp(a[len(h) + i] + b[len(h) + i]))))
    FROM (
        SELECT series_id, tape, h,
               list_transform(w_input, lambda w, i: list_dot_product(w, x) + b_input[i]) AS a,
               list_transform(w_state, lambda w, i: list_dot_product(w, h) + b_state[i]) AS b
        FROM (
            SELECT *, tape[-10] AS x, if(len(tape) % 10 = 0, list_transform(w_state[1], lambda w: 0), tape[-1]) AS h
            FROM unrolled JOIN weights ON layer_no = len(tape) // 10
        )
    )
)
SELECT series_id, 1 / (1 + exp(-list_dot_product(out_weights, tape[-1]) - out_bias)) AS gru_prob
FROM unrolled JOIN model ON len(tape) = 10 * (len(layers) + 1)
