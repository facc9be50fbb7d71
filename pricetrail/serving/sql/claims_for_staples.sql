-- The claims about each staple or its category, newest first.
SELECT
    s.staple, claim_id, if(c.staple = s.staple, 'staple', 'category') AS matched_on,
    claim_role, suspect, stage, source_date,
    row_number() OVER (
        PARTITION BY s.staple ORDER BY source_date DESC NULLS LAST, claim_id
    ) AS position
FROM staples s
JOIN public_claims c ON c.staple = s.staple OR c.staple = s.category
