WITH user_days AS (
  SELECT DISTINCT sender AS wallet, CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day
  FROM chain_txs
  WHERE success AND recipient IN (SELECT contract_address FROM ({{router_call_rows}}))
),
firsts AS (SELECT wallet, min(day) AS day FROM user_days GROUP BY wallet)
SELECT a.day, a.active_users, coalesce(n.new_users, 0) AS new_users
FROM (SELECT day, count(*) AS active_users FROM user_days GROUP BY day) a
LEFT JOIN (SELECT day, count(*) AS new_users FROM firsts GROUP BY day) n ON n.day = a.day
