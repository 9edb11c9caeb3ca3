-- uses: ingest_reported_flows
SELECT link_id, trade_date, (row_number() OVER (PARTITION BY link_id ORDER BY trade_date))::INT AS day_no,
       southbound_buy, southbound_sell, southbound_net
FROM (FROM ingest_reported_flows QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY trade_date DESC) <= 5)
