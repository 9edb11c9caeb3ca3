-- uses: candidate_losses
SELECT series_id, target, n_days, a / 20 AS w1, b / 20 AS w2, c / 20 AS w3, mae
FROM (
    SELECT series_id, target, a, b, c, count(*) AS n_days, avg(loss) AS mae
    FROM candidate_losses WHERE target <> 'direction'
    GROUP BY series_id, target, a, b, c
    QUALIFY mae <= min(mae) OVER (PARTITION BY series_id, target) + 1e-12
)
QUALIFY row_number() OVER (PARTITION BY series_id, target ORDER BY a, b) = 1
