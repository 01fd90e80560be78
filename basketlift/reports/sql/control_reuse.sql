SELECT ref_dt, sum(uses)::BIGINT AS pairs,
       (SELECT count(*) FROM match_features f WHERE f.ref_dt = u.ref_dt AND NOT is_target)
           AS controls_available,
       count(*) AS controls_used, max(uses) AS max_uses,
       first(crn ORDER BY uses DESC, crn) AS top_control,
       sum(uses) * sum(uses) / sum(uses * uses) AS effective_controls
FROM control_uses u
GROUP BY ref_dt
