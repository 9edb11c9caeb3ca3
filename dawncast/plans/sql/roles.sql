-- Six rows per series, one for each role.
SELECT series_id,
       unnest(['idx', 'spx', 'ndx', 'usdcnh', 'vix', 'fxi']) AS role,
       unnest([idx_id, spx_id, ndx_id, usdcnh_id, vix_id, fxi_id]) AS instrument_id
FROM series_setup
