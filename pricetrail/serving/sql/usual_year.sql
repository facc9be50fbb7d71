-- Each staple's last twelve months beside its usual range.
SELECT
    staple, calendar_month,
    row_number() OVER (PARTITION BY staple ORDER BY recent_month) AS position,
    strftime(recent_month, '%b') AS label,
    recent_month, recent_price, usual_low, usual_high
FROM seasonal_baseline
WHERE usual_low IS NOT NULL
