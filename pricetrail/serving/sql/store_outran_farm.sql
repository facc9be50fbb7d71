-- Foods by the lead of store price growth over farm price growth.
SELECT
    staple, change_only, farm_change, store_change,
    store_change - farm_change AS store_lead,
    round_even(farm_change * 100, 0)::BIGINT AS farm_percent,
    round_even(store_change * 100, 0)::BIGINT AS store_percent,
    store_percent > farm_percent AS outran,
    row_number() OVER (ORDER BY store_lead DESC, staple, change_only) AS position
FROM growth_since_2018
