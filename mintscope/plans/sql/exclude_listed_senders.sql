SELECT hash, block_time, sender, recipient, value, success
FROM chain_txs c
WHERE NOT EXISTS (SELECT 1 FROM address_labels l
                  WHERE l.kind IN ('aggregator', 'exchange') AND l.address = c.sender)
