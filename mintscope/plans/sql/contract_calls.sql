SELECT hash, block_time, sender, data, success
FROM chain_txs
WHERE recipient IN ({{registry_address}})
