-- Store prices of zero or less.
SELECT month, geo_code, commodity, price, released_at FROM retail_prices WHERE price <= 0
