SELECT ref_dt, crn, count(DISTINCT article_nbr) AS offers_taken FROM taken_offers GROUP BY ALL
