-- uses: closing_features, ingest_exchange_flows
WITH attached AS (
    SELECT c.*, (isodow(c.trade_date) - 1)::INT AS day_of_week,
           coalesce(last_value(f.southbound_net IGNORE NULLS) OVER days, 0) AS southbound_net,
           total_southbound_buy + total_southbound_sell AS turnover,
           lag(bar.close) OVER days AS base
    FROM closing_features c
    JOIN series_setup s ON s.series_id = c.series_id AND vix_id IS NOT NULL AND fxi_id IS NOT NULL
    LEFT JOIN ingest_exchange_flows f ON f.link_id = s.link_id AND f.trade_date = c.trade_date
    WINDOW days AS (PARTITION BY c.series_id ORDER BY c.trade_date)
), derived AS (
    SELECT * EXCLUDE (bar, turnover, base),
           coalesce(southbound_net / nullif(turnover, 0), 0) AS southbound_net_pct,
           CASE WHEN count(*) OVER five = 5 THEN avg(southbound_net) OVER five END AS southbound_net_5d_avg,
           southbound_net - lag(southbound_net) OVER (PARTITION BY series_id ORDER BY trade_date)
               AS southbound_flow_momentum,
           sign(southbound_net)::INT AS southbound_direction,
           (bar.high - base) / nullif(base, 0) * 100 AS high_pct,
           (bar.low - base) / nullif(base, 0) * 100 AS low_pct,
           (bar.close > base)::INT AS direction
    FROM attached
    WINDOW five AS (PARTITION BY series_id ORDER BY trade_date ROWS 4 PRECEDING)
)
SELECT * FROM derived WHERE COLUMNS(*) IS NOT NULL
