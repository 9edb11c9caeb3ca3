-- uses: parse_exchange_payloads
SELECT link_id, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_days,
       sum(buy) AS total_buy, sum(sell) AS total_sell, sum(buy - sell) AS total_net,
       count(*) FILTER (buy > sell) AS inflow_days, count(*) FILTER (buy < sell) AS outflow_days
FROM (
    SELECT link_id, trade_date, sse_southbound_buy + szse_southbound_buy AS buy,
           sse_southbound_sell + szse_southbound_sell AS sell
    FROM parse_exchange_payloads
    WHERE status = 'ok' AND isodow(request_date) <= 5
    QUALIFY row_number() OVER (PARTITION BY link_id, trade_date ORDER BY fetched_at DESC, request_date DESC) = 1
)
GROUP BY link_id, month_start
