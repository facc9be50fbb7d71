-- National farm, wholesale and store prices as long rows.
SELECT staple, month, 'Farm' AS series, farmgate_equivalent AS price FROM national_shares
UNION ALL
SELECT staple, month, 'Wholesale', wholesale_price FROM national_shares WHERE wholesale_price NOT NULL
UNION ALL
SELECT staple, month, 'Store', retail_price FROM national_shares
