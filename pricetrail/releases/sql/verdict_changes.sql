-- The verdicts without and with the newest releases.
WITH earlier AS (
    WITH downloads AS (SELECT * FROM earlier_downloads) SELECT * FROM ({{food_verdicts}})
)
SELECT
    staple, b.verdict AS verdict_before, a.verdict AS verdict_after,
    b.middle_change AS middle_change_before, a.middle_change AS middle_change_after,
    CASE
        WHEN b.verdict IS NULL THEN 'added'
        WHEN a.verdict IS NULL THEN 'dropped'
        WHEN a.verdict = b.verdict THEN 'same'
        ELSE 'flipped'
    END AS status
FROM earlier b
FULL JOIN food_verdicts a USING (staple)
