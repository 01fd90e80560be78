WITH masters AS (
    SELECT 'card' AS source, lylty_card_nbr AS key_value, 0 AS division_nbr,
           count(*) AS copies, count(DISTINCT (crn, lylty_card_status)) AS versions
    FROM card_detail GROUP BY ALL
    UNION ALL
    SELECT 'article', prod_nbr, division_nbr, count(*), count(DISTINCT (article_nbr, article_name))
    FROM article_master GROUP BY ALL
), used AS (
    SELECT 'card' AS source, lylty_card_nbr AS key_value, 0 AS division_nbr, count(*) AS uses
    FROM article_sales GROUP BY lylty_card_nbr
    UNION ALL
    SELECT 'article', prod_nbr, division_nbr, count(*) FROM article_sales GROUP BY ALL
)
SELECT source, key_value, division_nbr,
       CASE WHEN versions > 1 THEN 'conflicting' WHEN copies > 1 THEN 'repeated' ELSE 'missing' END
           AS problem,
       coalesce(copies, 0) AS master_rows, coalesce(uses, 0) AS sales_lines
FROM masters
FULL JOIN used USING (source, key_value, division_nbr)
WHERE key_value IS NOT NULL AND division_nbr IS NOT NULL AND copies IS DISTINCT FROM 1
