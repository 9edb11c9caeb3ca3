-- uses: southbound_pages
WITH listed AS (
    SELECT link_id, channel_code, fetched_at, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM southbound_pages
), dated AS (
    SELECT *, left(json_extract_string(record, '$.TRADE_DATE'), 10) AS day_text,
           try_cast(day_text AS DATE) AS trade_date,
           list_transform(
               json_extract(record, ['$.BUY_AMT', '$.SELL_AMT', '$.NET_DEAL_AMT']),
               lambda a: if(json_type(a) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(a AS DOUBLE)),
                            try_cast(a AS DOUBLE), NULL)
           ) AS amounts
    FROM listed
), winners AS (
    SELECT * FROM dated
    WHERE trade_date IS NOT NULL AND regexp_full_match(day_text, '\d{4}-\d\d-\d\d')
    QUALIFY row_number() OVER (
        PARTITION BY link_id, channel_code, trade_date ORDER BY fetched_at DESC, page_no DESC, place DESC
    ) = 1
)
SELECT link_id, trade_date,
       sh.amounts[1] AS sh_buy, sh.amounts[2] AS sh_sell, sh.amounts[3] AS sh_net,
       sz.amounts[1] AS sz_buy, sz.amounts[2] AS sz_sell, sz.amounts[3] AS sz_net,
       coalesce(sh_buy, 0) + coalesce(sz_buy, 0) AS southbound_buy,
       coalesce(sh_sell, 0) + coalesce(sz_sell, 0) AS southbound_sell,
       coalesce(sh_net, 0) + coalesce(sz_net, 0) AS southbound_net
FROM (FROM winners WHERE channel_code = '002') sh
FULL JOIN (FROM winners WHERE channel_code = '004') sz USING (link_id, trade_date)
