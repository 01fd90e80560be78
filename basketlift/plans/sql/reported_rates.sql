SELECT ref_dt, max(match_rate) AS match_rate
FROM advertiser_match_rate
JOIN banner USING (advertiser)
GROUP BY ALL
