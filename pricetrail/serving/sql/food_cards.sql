-- Each judged staple's card.
SELECT
    staple, month, months_in_period, retail_price, farmgate_equivalent, trader_cut, store_cut,
    CASE WHEN wholesale_price IS NULL THEN greatest(price_gap, 0) END AS gap,
    verdict, middle_change, cpi_change, up, down,
    round_even(farmer_share * 100, 0)::BIGINT AS farmer_whole,
    typical_whole,
    ['less', 'about', 'more'][2 + sign(farmer_whole - typical_whole)] AS compared
FROM food_verdicts
JOIN national_shares USING (staple)
LEFT JOIN up_and_down USING (staple)
LEFT JOIN (SELECT geo_code, farmer_whole AS typical_whole FROM typical_split) USING (geo_code)
WHERE is_latest
