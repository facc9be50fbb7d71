-- The fines against suspects.
SELECT count(*) AS fines, sum(fine) AS total_fine, max(source_date) AS latest_date
FROM public_claims
WHERE claim_role = 'suspect' AND isfinite(fine)
