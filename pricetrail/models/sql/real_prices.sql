-- Monthly farm and store prices in 2018 money.
SELECT
    month, geo_code, staple, cpi,
    farmgate_equivalent / cpi * 100 AS real_farm,
    retail_price / cpi * 100 AS real_store
FROM farmer_share_monthly
JOIN (
    SELECT month, avg(cpi) AS cpi FROM stage_cpi WHERE commodity = '0 - ALL GOODS' GROUP BY month
) USING (month)
WHERE months_in_period = 1 AND cpi > 0
