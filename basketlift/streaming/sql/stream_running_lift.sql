SELECT ref_dt, txn_date,
       coalesce(sum(net) FILTER (is_target), 0)::DOUBLE AS target_spend,
       coalesce(sum(net) FILTER (NOT is_target), 0)::DOUBLE AS control_spend,
       coalesce(sum(if(is_target, net, -net)), 0)::DOUBLE AS running_gap
FROM (SELECT *, ref_dt + unnest(range(7))::INT AS txn_date
      FROM (SELECT ref_dt, unnest([crn, crn_0]) AS member, unnest([true, false]) AS is_target
            FROM match_controls))
LEFT JOIN counted_lines ON crn = member AND start_txn_date BETWEEN ref_dt AND txn_date
GROUP BY ALL
