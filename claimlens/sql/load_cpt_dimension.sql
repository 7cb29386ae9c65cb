-- The procedure dimension loaded into an empty warehouse.
SELECT * FROM dim_cpt ORDER BY cpt_code
