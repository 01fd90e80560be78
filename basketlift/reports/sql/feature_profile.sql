WITH counts AS (
    SELECT ref_dt + 7 * past AS week, population, feature, round(x, 11) AS x,
           sum(1 - past) AS own, sum(past) AS earlier
    FROM population_values, (VALUES (0), (1)) weeks(past)
    GROUP BY ALL
), gaps AS (
    SELECT week AS ref_dt, population, feature,
           abs(sum(own) OVER so_far / nullif(sum(own) OVER whole, 0)
               - sum(earlier) OVER so_far / nullif(sum(earlier) OVER whole, 0)) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY week, population, feature), so_far AS (whole ORDER BY x)
)
SELECT ref_dt, population, feature, count(*) AS row_count, min(x) AS min_value, avg(x) AS mean_value,
       median(x) AS median_value, max(x) AS max_value, any_value(drift) AS drift
FROM population_values
JOIN (SELECT ref_dt, population, feature, max(gap) AS drift FROM gaps GROUP BY ALL)
    USING (ref_dt, population, feature)
GROUP BY ALL
