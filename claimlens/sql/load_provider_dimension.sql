-- The provider dimension loaded into an empty warehouse.
SELECT * FROM dim_provider ORDER BY provider_id
