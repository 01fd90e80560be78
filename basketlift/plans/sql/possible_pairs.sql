-- Every target with every control of its week; rank differences are integers over `unit`.
SELECT t.ref_dt, t.crn, t.cvm, k.crn AS crn_0, t.cvm = k.cvm AS same_segment,
       (t.a - k.a) * t.m AS a, (t.b - k.b) * t.m AS b,
       (t.c - k.c) * t.n AS c, (t.d - k.d) * t.n AS d, t.n * t.m AS unit
FROM rank_positions t
JOIN rank_positions k ON k.ref_dt = t.ref_dt
WHERE t.is_target AND NOT k.is_target
