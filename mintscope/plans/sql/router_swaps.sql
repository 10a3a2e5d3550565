SELECT c.tx_hash, c.block_time, c.success, x.sender AS buyer
FROM ({{router_call_rows}}) c
LEFT JOIN (SELECT hash, sender FROM chain_txs
           WHERE recipient IN (SELECT contract_address FROM ({{router_call_rows}}))) x
  ON x.hash = c.tx_hash
