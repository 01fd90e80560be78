-- The customers who are ranked and matched.
SELECT * FROM cohorts
