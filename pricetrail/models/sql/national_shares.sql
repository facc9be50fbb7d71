-- The nation's rows of the share mart.
SELECT * FROM farmer_share_monthly WHERE geo_code = '000000000'
