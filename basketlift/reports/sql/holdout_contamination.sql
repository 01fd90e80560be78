SELECT ref_dt, count(*) AS buyers, count(*) FILTER (has_click) AS clicked,
       count(responder_class) AS responded, count(w.crn) AS campaigned, count(cvm) AS controls,
       count(cvm) FILTER (has_click) AS controls_clicked
FROM (SELECT *, EXISTS (SELECT 1 FROM resolved_clicks c
                        WHERE c.crn = h.crn
                          AND timezone('UTC', time_utc)::DATE - ref_dt BETWEEN -8 AND 6) AS has_click
      FROM holdout_buyers h)
LEFT JOIN attribute_responders USING (ref_dt, crn)
LEFT JOIN campaign_weeks w USING (ref_dt, crn)
LEFT JOIN control_cohort USING (ref_dt, crn)
GROUP BY ALL
