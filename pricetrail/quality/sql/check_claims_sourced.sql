-- Each claim with each of its problems.
SELECT *
FROM (
    SELECT
        claim_id,
        unnest([
            if(coalesce(claim, '') = '', 'no_claim', NULL),
            if(coalesce(status, '') = '', 'no_status', NULL),
            if(coalesce(source_name, '') = '', 'no_source_name', NULL),
            if(coalesce(source_url, '') = '', 'no_source_url', NULL),
            if(source_date IS NULL, 'no_source_date', NULL),
            if(claim_role IN ('suspect', 'alibi'), NULL, 'bad_role'),
            if(stage NOT IN ('ruling', 'charge', 'finding', 'allegation', 'research'),
                'bad_stage', NULL),
            if(source_url <> '' AND NOT starts_with(source_url, 'https://'), 'not_https', NULL),
            if(regexp_matches(status, '[oO][pP][iI][nN][iI][oO][nN]'), 'opinion', NULL)
        ]) AS problem
    FROM public_claims
)
WHERE problem IS NOT NULL
