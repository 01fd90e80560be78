WITH bins AS (
    SELECT ref_dt, population, feature, unnest(range(1, 11))::INT AS bin,
           min(x) - if(max(x) - min(x) <= 1e-12, 0.5, 0) AS range_low,
           max(x) + if(max(x) - min(x) <= 1e-12, 0.5, 0) AS range_high
    FROM population_values
    GROUP BY ref_dt, population, feature
)
SELECT bins.*,
       count(*) FILTER (bin = least(floor(10 * (x - range_low) / (range_high - range_low) + 1e-9), 9) + 1)
           AS customers
FROM bins
JOIN population_values USING (ref_dt, population, feature)
GROUP BY ALL
