-- The clicks that the study knows of.
SELECT * FROM ad_click
