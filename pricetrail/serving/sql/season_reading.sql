-- Each staple's cheapest and dearest month, and its latest price against the usual range.
WITH seasonal AS (SELECT * FROM seasonal_baseline WHERE swing >= 0.05),
extremes AS (
    SELECT
        staple,
        first(calendar_month ORDER BY ratio_median, calendar_month) AS cheapest_month,
        first(calendar_month ORDER BY ratio_median DESC, calendar_month) AS dearest_month
    FROM seasonal
    GROUP BY staple
),
newest AS (
    SELECT
        staple,
        [round_even(x, if(x >= 20, 0, 2)) FOR x IN [recent_price, usual_low, usual_high]] AS shown
    FROM seasonal
    WHERE recent_month = latest_month AND usual_low IS NOT NULL
)
SELECT
    staple, latest_month, cheapest_month, dearest_month,
    shown[1] AS shown_price, shown[2] AS shown_low, shown[3] AS shown_high,
    CASE
        WHEN cheapest_month IS NULL THEN 'barely_changes'
        WHEN shown IS NULL THEN NULL
        WHEN shown_price > shown_high THEN 'higher'
        WHEN shown_price < shown_low THEN 'lower'
        ELSE 'usual'
    END AS reading
FROM (SELECT DISTINCT staple, latest_month FROM seasonal_baseline)
LEFT JOIN extremes USING (staple)
LEFT JOIN newest USING (staple)
