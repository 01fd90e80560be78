SELECT ref_dt, crn_0 AS crn, count(*) AS uses FROM match_controls GROUP BY ALL
