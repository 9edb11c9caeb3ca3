-- uses: closes
SELECT *,
       CASE WHEN count(*) OVER five = 5 THEN avg(close_price) OVER five END AS ma5,
       CASE WHEN count(change_pct) OVER ten = 10 THEN stddev_samp(change_pct) OVER ten END AS volatility
FROM (
    SELECT *, lag(close_price) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_close,
           close_price - prev_close AS close_diff,
           close_price / nullif(prev_close, 0) - 1 AS change_pct
    FROM closes
)
WINDOW five AS (PARTITION BY instrument_id ORDER BY trade_date ROWS 4 PRECEDING),
       ten AS (PARTITION BY instrument_id ORDER BY trade_date ROWS 9 PRECEDING)
