-- The unambiguous wholesale prices.
SELECT * EXCLUDE (matches) FROM matched_wholesale_prices WHERE matches = 1
