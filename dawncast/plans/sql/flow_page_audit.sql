-- uses: southbound_pages
WITH numbers AS (
    SELECT link_id, channel_code, unnest(generate_series(1, max(page_no)))::INT AS page_no
    FROM southbound_pages GROUP BY link_id, channel_code
), audited AS (
    SELECT link_id, channel_code, page_no, count(fetched_at) AS attempts,
           CASE WHEN bool_or(len(records) > 0) THEN 'ok' WHEN bool_or(json_type(page) = 'OBJECT') THEN 'empty'
                WHEN attempts > 0 THEN 'broken' ELSE 'missing' END AS status,
           coalesce(arg_max(len(records), fetched_at) FILTER (len(records) > 0), 0)::INT AS n_records
    FROM numbers LEFT JOIN southbound_pages USING (link_id, channel_code, page_no)
    GROUP BY link_id, channel_code, page_no
)
SELECT *, NOT EXISTS (
    FROM audited b
    WHERE b.link_id = a.link_id AND b.channel_code = a.channel_code AND b.page_no < a.page_no AND b.status <> 'ok'
) AS reached
FROM audited a
