-- The farm prices that are neither ambiguous nor excluded.
SELECT * EXCLUDE (matches, excluded) FROM matched_farm_prices WHERE matches = 1 AND NOT excluded
