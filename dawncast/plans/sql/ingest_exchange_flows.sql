-- uses: parse_exchange_payloads
SELECT * EXCLUDE (request_date, fetched_at, status),
       sse_southbound_buy + szse_southbound_buy AS total_southbound_buy,
       sse_southbound_sell + szse_southbound_sell AS total_southbound_sell,
       total_southbound_buy - total_southbound_sell AS southbound_net
FROM parse_exchange_payloads
WHERE status = 'ok' AND isodow(request_date) <= 5 AND request_date BETWEEN DATE '2025-06-30' - 1095 AND DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY link_id, trade_date ORDER BY fetched_at DESC, request_date DESC) = 1
