-- The exclusion list with the findings of both audits added.
SELECT geo_code, staple, price_month FROM share_exclusions
UNION ALL
SELECT geo_code, staple, NULL FROM unit_mismatch_candidates WHERE NOT already_excluded
UNION ALL
SELECT '000000000', staple, month FROM unsupported_national_prices
