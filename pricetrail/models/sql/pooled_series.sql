-- The national farm and store series of all foods.
SELECT
    staple, false AS change_only, month, months_in_period,
    farmgate_equivalent AS farm, retail_price AS store
FROM national_shares
UNION ALL BY NAME
SELECT *, true AS change_only, 1 AS months_in_period FROM change_only_monthly
