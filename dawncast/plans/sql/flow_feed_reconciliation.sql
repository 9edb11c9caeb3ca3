-- uses: ingest_reported_flows, ingest_exchange_flows
SELECT link_id, trade_date, r.southbound_net AS reported_net, e.southbound_net AS exchange_net,
       if(abs(reported_net - exchange_net) < 0.005, 0, reported_net - exchange_net) AS difference,
       CASE WHEN exchange_net IS NULL THEN 'only_reported' WHEN reported_net IS NULL THEN 'only_exchange'
            WHEN difference = 0 THEN 'match' ELSE 'differ' END AS status
FROM ingest_reported_flows r FULL JOIN ingest_exchange_flows e USING (link_id, trade_date)
