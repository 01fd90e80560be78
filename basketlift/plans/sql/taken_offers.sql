SELECT date_trunc('week', use_date)::DATE AS ref_dt, *
FROM offer_use
WHERE use_date IS NOT NULL AND crn NOT IN ('0', '-1')
