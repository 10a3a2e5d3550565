SELECT CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day,
       least(buyer, seller) AS wallet_a, greatest(buyer, seller) AS wallet_b,
       count(DISTINCT tx_hash) AS txs
FROM ({{window_trades}}) w
WHERE platform = 'lumen' AND buyer IS NOT NULL AND seller IS NOT NULL
  AND buyer NOT IN (SELECT address FROM address_labels WHERE kind = 'aggregator')
GROUP BY 1, 2, 3
HAVING count(DISTINCT tx_hash) >= 3
