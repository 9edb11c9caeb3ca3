-- uses: ingest_reported_flows, ingest_exchange_flows
SELECT feed, link_id, count(*) AS n_days, min(trade_date) AS first_date, max(trade_date) AS last_date,
       avg(net) AS mean_net, stddev_samp(net) AS std_net, max(net) AS max_net, min(net) AS min_net,
       count(*) FILTER (net > 0) AS inflow_days, count(*) FILTER (net < 0) AS outflow_days
FROM (
    SELECT 'reported' AS feed, link_id, trade_date, southbound_net AS net FROM ingest_reported_flows
    UNION ALL
    SELECT 'exchange', link_id, trade_date, southbound_net FROM ingest_exchange_flows
)
GROUP BY feed, link_id
