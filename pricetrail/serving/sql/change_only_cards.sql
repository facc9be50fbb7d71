-- Each change-only food's card.
WITH cards AS (
    SELECT
        m.staple, m.month, m.farm, m.store,
        y.farm_change AS farm_year, y.store_change AS store_year,
        f.change AS farm_since, s.change AS store_since
    FROM change_only_monthly m
    JOIN change_from_2018 f ON f.staple = m.staple AND f.month = m.month AND f.series = 'Farm'
    JOIN change_from_2018 s ON s.staple = m.staple AND s.month = m.month AND s.series = 'Store'
    LEFT JOIN price_changes_yearly y ON y.staple = m.staple AND y.change_only
    QUALIFY m.month = max(m.month) OVER (PARTITION BY m.staple)
)
SELECT
    *,
    ['fell', 'flat', 'rose'][2 + sign(round_even(farm_year * 100, 0))] AS farm_year_move,
    ['fell', 'flat', 'rose'][2 + sign(round_even(store_year * 100, 0))] AS store_year_move,
    ['fell', 'flat', 'rose'][2 + sign(round_even(farm_since * 100, 0))] AS farm_since_move,
    ['fell', 'flat', 'rose'][2 + sign(round_even(store_since * 100, 0))] AS store_since_move,
    round_even(store_since * 100, 0) > round_even(farm_since * 100, 0) AS store_outran
FROM cards
