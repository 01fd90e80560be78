SELECT ref_dt, crn, is_target,
       unnest(['spend_8wk', 'spend_26wk']) AS feature, unnest([spend_8wk, spend_26wk]) AS x
FROM cohorts
