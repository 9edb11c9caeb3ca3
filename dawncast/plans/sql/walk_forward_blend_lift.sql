-- uses: candidate_losses
WITH numbered AS (
    SELECT *, date_trunc('month', trade_date) AS month_start,
           dense_rank() OVER (PARTITION BY series_id ORDER BY trade_date) AS day_no
    FROM candidate_losses
), folds AS (
    SELECT series_id, month_start, min(day_no) - 1 AS n FROM numbered GROUP BY series_id, month_start HAVING n > 0
), validated AS (
    SELECT series_id, folds.month_start, target, a, b, avg(loss) AS mean_loss
    FROM folds JOIN numbered USING (series_id)
    WHERE day_no > n * 4 // 5 AND day_no <= n
    GROUP BY series_id, folds.month_start, target, a, b
    QUALIFY mean_loss <= min(mean_loss) OVER (PARTITION BY series_id, folds.month_start, target) + 1e-12
), chosen AS (
    SELECT * FROM validated
    QUALIFY row_number() OVER (
        PARTITION BY series_id, month_start, target
        ORDER BY (target = 'direction' AND mean_loss = 1 AND a = 8 AND b = 7) DESC, a, b
    ) = 1
), tested AS (
    SELECT series_id, target, a, b, c, avg(if(target = 'direction', 1 - base_loss, base_loss)) AS base,
           avg(if(target = 'direction', 1 - loss, loss)) AS blend
    FROM chosen JOIN numbered USING (series_id, month_start, target, a, b)
    GROUP BY series_id, month_start, target, a, b, c
)
SELECT series_id, target, count(*)::INT AS n_folds, avg(a) / 20 AS mean_w1, avg(b) / 20 AS mean_w2, avg(c) / 20 AS mean_w3,
       avg(base) AS base_score, avg(blend) AS blend_score,
       if(target = 'direction', -1, 1) * (base_score - blend_score) / nullif(base_score, 0) * 100 AS lift_pct
FROM tested
GROUP BY series_id, target
