WITH firsts AS (
    SELECT crn, min(ref_dt) AS first_week, arg_min(responder_class, ref_dt) AS first_class
    FROM attribute_responders
    GROUP BY crn
), observed AS (
    SELECT *, unnest(generate_series(
                  0, ((SELECT max(ref_dt) FROM attribute_responders) - first_week) // 7
              ))::INT AS weeks_since
    FROM firsts
)
SELECT first_week, first_class, weeks_since, count(*) AS cohort_size,
       count(responder_class) AS responding, count(*) FILTER (total_spend > 0) AS buying
FROM (SELECT *, first_week + 7 * weeks_since AS ref_dt FROM observed)
LEFT JOIN attribute_responders USING (ref_dt, crn)
LEFT JOIN week_channel_spend USING (ref_dt, crn)
GROUP BY ALL
