-- Each staple's twelve latest national shares.
SELECT
    staple, month, farmer_share,
    row_number() OVER (PARTITION BY staple ORDER BY month DESC) AS position
FROM national_shares
QUALIFY position <= 12
