SELECT run_nbr, ref_dt, crn,
       coalesce(sum(net) FILTER (age <= 57), 0)::DOUBLE / 8 AS target_8wk,
       coalesce(sum(net), 0)::DOUBLE / 26 AS target_26wk,
       coalesce(sum(net) FILTER (age <= 57 AND void_flag = 'N'), 0)::DOUBLE / 8 AS control_8wk,
       coalesce(sum(net) FILTER (age <= 182 AND void_flag = 'N'), 0)::DOUBLE / 26 AS control_26wk
FROM (SELECT *, ref_dt - start_txn_date AS age
      FROM (VALUES (1, DATE '2025-01-13', DATE '2025-01-13'), (2, DATE '2025-01-20', DATE '2025-01-20'),
                   (3, DATE '2025-01-13', DATE '9999-12-31'), (3, DATE '2025-01-20', DATE '9999-12-31'),
                   (3, DATE '2025-01-27', DATE '9999-12-31')) AS runs (run_nbr, ref_dt, loaded_through)
      JOIN customer_lines ON load_date <= loaded_through)
WHERE age BETWEEN 1 AND 183
GROUP BY ALL
