SELECT f.tx_hash, f.sender, f.recipient, f.value, p.pool
FROM ({{trace_flows}}) f
JOIN (SELECT DISTINCT pool FROM ({{pool_registry}})) p
  ON f.sender = p.pool OR f.recipient = p.pool
