-- uses: parse_exchange_payloads
WITH wanted AS (
    SELECT link_id, DATE '2025-06-30' - unnest(generate_series(0, 1095))::INT AS request_date
    FROM (SELECT link_id FROM series_setup UNION SELECT link_id FROM exchange_payloads)
    WHERE link_id IS NOT NULL
)
SELECT link_id, request_date, strftime(request_date, '%Y%m%d') AS request_key, count(fetched_at) AS attempts,
       coalesce(arg_max(status, fetched_at), 'never_requested') AS reason
FROM wanted LEFT JOIN parse_exchange_payloads USING (link_id, request_date)
WHERE isodow(request_date) <= 5
GROUP BY link_id, request_date
HAVING count(*) FILTER (status = 'ok') = 0
