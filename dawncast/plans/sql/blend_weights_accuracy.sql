-- uses: candidate_losses
SELECT series_id, count(*) AS n_days, a / 20 AS w1, b / 20 AS w2, c / 20 AS w3, avg(1 - loss) AS accuracy
FROM candidate_losses WHERE target = 'direction'
GROUP BY series_id, a, b, c
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY accuracy DESC, (accuracy = 0 AND a = 8 AND b = 7) DESC, a, b) = 1
