-- The distinct attempts for the two southbound channels, with their records.
SELECT * EXCLUDE (body), if(json_valid(body), body, 'null') AS page,
       if(json_type(page, '$.result.data') = 'ARRAY', json_extract(page, '$.result.data[*]'), []) AS records
FROM (SELECT DISTINCT * FROM flow_pages WHERE channel_code IN ('002', '004'))
