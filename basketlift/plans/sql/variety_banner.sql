SELECT 1060 AS division_nbr, 'Variety_Search' AS advertiser
