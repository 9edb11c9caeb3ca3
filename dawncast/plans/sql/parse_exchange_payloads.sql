WITH unwrapped AS (
    SELECT DISTINCT link_id, request_date, fetched_at, http_status,
           rtrim(regexp_replace(replace(body, 'tabData = ', ''), '\s+$', ''), ';') AS script
    FROM exchange_payloads
), decoded AS (
    SELECT *, if(json_valid(script), script, 'null') AS document,
           from_json(document, '[{"date": "VARCHAR", "market": "VARCHAR",
               "content": [{"table": {"schema": [["VARCHAR"]], "tr": [{"td": [["VARCHAR"]]}]}}]}]') AS items
    FROM unwrapped
), markets AS (
    SELECT link_id, request_date, fetched_at, place, item.market,
           list_filter(item.content, lambda c: list_has_all(c['table']['schema'][1], ['Buy Turnover', 'Sell Turnover']))
               [1]['table'] AS turnover
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM decoded)
    WHERE contains(item.market, 'Southbound')
), cells AS (
    SELECT *, list_position(turnover['schema'][1], side || ' Turnover') AS row_no, turnover.tr[row_no].td AS td
    FROM (SELECT *, unnest(['Buy', 'Sell']) AS side FROM markets)
    QUALIFY max(row_no) OVER (PARTITION BY link_id, request_date, fetched_at, place) <= len(turnover.tr)
), amounts AS (
    SELECT link_id, request_date, fetched_at, bool_or(amount IS NULL) AS unreadable,
           arg_max(amount, place) FILTER (exchange = 'sse' AND side = 'Buy') AS sse_buy,
           arg_max(amount, place) FILTER (exchange = 'sse' AND side = 'Sell') AS sse_sell,
           arg_max(amount, place) FILTER (exchange = 'szse' AND side = 'Buy') AS szse_buy,
           arg_max(amount, place) FILTER (exchange = 'szse' AND side = 'Sell') AS szse_sell
    FROM (
        SELECT *, CASE WHEN contains(market, 'SSE') THEN 'sse' WHEN contains(market, 'SZSE') THEN 'szse' END AS exchange,
               replace(td[1][1], ',', '') AS digits,
               if(td IS NULL OR digits = '', 0, try_cast(digits AS DOUBLE)) AS amount
        FROM cells
    )
    GROUP BY link_id, request_date, fetched_at
)
SELECT link_id, request_date, fetched_at,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'no_data'
            WHEN json_type(document) <> 'ARRAY' OR unreadable THEN 'broken'
            WHEN strftime(try_cast(items[-1].date AS DATE), '%Y-%m-%d') = items[-1].date THEN 'ok'
            ELSE 'undated' END AS status,
       if(status = 'ok', try_cast(items[-1].date AS DATE), NULL) AS trade_date,
       if(status = 'ok', coalesce(sse_buy, 0), NULL) AS sse_southbound_buy,
       if(status = 'ok', coalesce(sse_sell, 0), NULL) AS sse_southbound_sell,
       if(status = 'ok', coalesce(szse_buy, 0), NULL) AS szse_southbound_buy,
       if(status = 'ok', coalesce(szse_sell, 0), NULL) AS szse_southbound_sell
FROM decoded LEFT JOIN amounts USING (link_id, request_date, fetched_at)
