WITH RECURSIVE holdings AS (
    SELECT *
    FROM (SELECT crn, 'device' AS kind, nullif(user_id, '0') AS item FROM identity_map
          UNION SELECT crn, 'card', nullif(nullif(lylty_card_nbr, '0'), '-1') FROM card_detail)
    WHERE crn NOT IN ('0', '-1')
), reachable (crn, other) AS (
    SELECT crn, crn FROM holdings
    UNION
    SELECT r.crn, b.crn
    FROM reachable r
    JOIN holdings a ON a.crn = r.other
    JOIN holdings b USING (kind, item)
)
SELECT crn, min(other) AS household, count(*) AS members FROM reachable GROUP BY crn
