SELECT wallet, funder, funded_at FROM (
  SELECT c.recipient AS wallet, c.sender AS funder, c.block_time AS funded_at,
         row_number() OVER (PARTITION BY c.recipient ORDER BY c.block_time, c.hash) AS rn
  FROM chain_txs c
  WHERE c.recipient IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM address_labels l
                    WHERE l.kind IN ('aggregator', 'exchange') AND l.address = c.sender)
) ranked WHERE rn = 1
