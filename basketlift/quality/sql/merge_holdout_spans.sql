-- A period starts where no earlier span reaches the day before; a span joins the latest such start.
WITH valid AS (
    SELECT DISTINCT crn, control_type, control_start_date AS first_day, control_end_date AS last_day
    FROM control_group
    WHERE control_type IS NOT NULL AND control_start_date <= control_end_date
), starts AS (
    SELECT DISTINCT crn, control_type, first_day AS period_start
    FROM valid s
    WHERE NOT EXISTS (SELECT 1 FROM valid e
                      WHERE e.crn = s.crn AND e.control_type = s.control_type
                        AND s.first_day - 1 BETWEEN e.first_day AND e.last_day)
)
SELECT v.crn, v.control_type, period_start, max(last_day) AS period_end, count(*) AS spans
FROM valid v
ASOF JOIN starts s ON s.crn = v.crn AND s.control_type = v.control_type AND first_day >= period_start
GROUP BY ALL
