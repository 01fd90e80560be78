SELECT ref_dt, window_hours, count(*) FILTER (covered) AS direct_crns,
       count(*) FILTER (product AND NOT covered) AS indirect_crns,
       count(*) FILTER (NOT product) AS generic_crns, count(*) AS responders
FROM (SELECT ref_dt, window_hours, crn, bool_or(is_covered) AS covered, bool_or(is_product) AS product
      FROM (SELECT *, unnest([1, 24, 72, 192, 336]) AS window_hours FROM click_lines)
      WHERE hours_later < window_hours
      GROUP BY ALL)
GROUP BY ALL
