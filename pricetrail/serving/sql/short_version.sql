-- The twelve headline numbers.
WITH hook AS (SELECT * FROM episode_low WHERE staple = 'Round bavulewe'),
nation AS (SELECT * FROM price_split WHERE geo_code = '000000000')
SELECT
    (SELECT low_month FROM hook) AS hook_month,
    (SELECT low_farm FROM hook) AS hook_farm,
    (SELECT low_store FROM hook) AS hook_store,
    (SELECT low_farmer FROM hook) AS hook_farmer,
    (SELECT farmer_whole FROM typical_split WHERE geo_code = '000000000') AS farmer,
    (SELECT traders_then FROM median_parts) AS traders_then,
    (SELECT traders_now FROM median_parts) AS traders_now,
    (SELECT drop_save FROM up_down_summary) AS drop_save,
    (SELECT count(*) FROM nation WHERE nation.farmer < 50) AS under_half,
    (SELECT count(*) FROM nation) AS shared,
    (SELECT count(*) FROM store_outran_farm o WHERE o.outran) AS outran,
    (SELECT count(*) FROM store_outran_farm) AS foods
