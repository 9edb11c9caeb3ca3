-- Serving features keyed like training rows.
-- uses: serving_features
SELECT * RENAME (as_of AS trade_date) FROM serving_features
