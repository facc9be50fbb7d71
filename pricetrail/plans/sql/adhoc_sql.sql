-- The answer to the example statement.
SELECT staple, verdict, up_pass_through, down_pass_through, month, farmer_share
FROM food_verdicts
JOIN farmer_share_monthly USING (staple)
WHERE geo_level = 'national' AND is_latest
