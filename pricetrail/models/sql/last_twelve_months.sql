-- The span that "now" stands for.
SELECT (max(month) - INTERVAL 11 MONTH)::DATE AS now_start, max(month) AS now_end
FROM national_shares
