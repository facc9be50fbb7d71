-- Shares of at most zero or above one.
SELECT month, geo_code, staple, farmgate_equivalent, retail_price, farmer_share
FROM farmer_share_monthly
WHERE round(farmer_share, 12) <= 0 OR round(farmer_share, 12) > 1
