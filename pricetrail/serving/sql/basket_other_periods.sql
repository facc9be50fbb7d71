-- The receipt lines that are priced in another period than their basket's usual one.
WITH labels AS (
    SELECT DISTINCT
        month, months_in_period,
        if(
            months_in_period = 1,
            monthname(month),
            monthname(month) || '–' || monthname(month + INTERVAL 2 MONTH)
        ) || ' ' || year(month) AS label
    FROM basket_receipts
)
SELECT
    r.basket_id, r.line_no, lower(split_part(r.item, ',', 1)) || left(r.item, 0) AS food,
    r.month, r.months_in_period, own.label AS period_label, usual.label AS usual_label
FROM basket_receipts r
JOIN basket_summary s USING (basket_id)
JOIN labels own USING (month, months_in_period)
JOIN labels usual
    ON usual.month = s.usual_month AND usual.months_in_period = s.usual_months_in_period
WHERE NOT r.is_total AND own.label <> usual.label
