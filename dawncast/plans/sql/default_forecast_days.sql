-- Every series on the default forecast day.
SELECT series_id, DATE '2025-06-30' AS as_of FROM series_setup
