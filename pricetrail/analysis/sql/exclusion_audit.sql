-- Each distinct exclusion, and the unambiguous farm prices that it covers.
SELECT
    x.*, count(f.month) AS removed_rows, min(f.month) AS first_month, max(f.month) AS last_month
FROM (SELECT geo_code, staple, price_month, count(*) AS entries FROM share_exclusions GROUP BY ALL) x
LEFT JOIN matched_farm_prices f
    ON f.geo_code = x.geo_code AND f.staple = x.staple AND f.matches = 1
    AND f.month = coalesce(x.price_month, f.month)
GROUP BY ALL
