-- Series whose median share, exclusions aside, is at least 0.9.
SELECT
    geo_code, staple, count(*) AS periods,
    count(*) FILTER (round(farmer_share, 12) > 1) AS periods_above_one,
    median(farmer_share) AS median_share,
    EXISTS (
        SELECT 1
        FROM share_exclusions x
        WHERE x.geo_code = s.geo_code AND x.staple = s.staple AND x.price_month IS NULL
    ) AS already_excluded
FROM covered_farm_prices s
GROUP BY geo_code, staple
HAVING median_share >= 0.9
