-- The banner under study.
SELECT unnest([1005, 1030]) AS division_nbr, 'Supermarket_Search' AS advertiser
