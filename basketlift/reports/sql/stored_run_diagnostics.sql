SELECT 'supermarket' AS banner, * FROM feature_profile
UNION ALL
SELECT 'variety', * FROM variety_feature_profile
