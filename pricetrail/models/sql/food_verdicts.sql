-- Whether each staple's gap grew more than five points faster than inflation.
WITH figures AS (
    SELECT
        a.staple, s.category, s.unit, a.* EXCLUDE (staple),
        goods.cpi_then, goods.cpi_now, goods.cpi_change,
        diesel.cpi_change AS diesel_change,
        transport.cpi_change AS transport_change,
        fuel.cpi_change AS fuel_change,
        coalesce(p.up_months, 0) AS up_months, p.up_pass_through,
        coalesce(p.down_months, 0) AS down_months, p.down_pass_through
    FROM then_now_averages a
    JOIN staples s ON s.staple = a.staple
    LEFT JOIN pass_through p ON p.staple = a.staple AND p.geo_code = '000000000'
    LEFT JOIN cpi_changes goods ON goods.commodity = '0 - ALL GOODS'
    LEFT JOIN cpi_changes diesel ON diesel.commodity = '7.2 - Diesel oil'
    LEFT JOIN cpi_changes transport ON transport.commodity = '7 - TRAVEL, FREIGHT'
    LEFT JOIN cpi_changes fuel ON fuel.commodity = '4 - HOME ENERGY'
)
SELECT *, if(middle_change > cpi_change + 0.05, 'suspicious', 'cleared') AS verdict FROM figures
