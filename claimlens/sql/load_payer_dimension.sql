-- The payer dimension loaded into an empty warehouse.
SELECT * FROM dim_payer ORDER BY payer_id
