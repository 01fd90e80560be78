SELECT ref_dt, crn, crns[1] AS crn_0, crns[2] AS crn_1, crns[3] AS crn_2,
       distances[1] AS dist_0, distances[2] AS dist_1, distances[3] AS dist_2
FROM (SELECT ref_dt, crn, list(crn_0 ORDER BY square, crn_0) AS crns,
             list(sqrt(square) / unit / 2 ORDER BY square) AS distances
      FROM (SELECT *, a * a + b * b + c * c + d * d AS square FROM possible_pairs)
      GROUP BY ALL)
