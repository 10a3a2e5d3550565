WITH sales AS (
  SELECT p.*, t.token_address, t.token_id
  FROM market_payments p
  LEFT JOIN market_tokens t ON t.tx_hash = p.tx_hash AND t.trade_id = p.trade_id
),
tagged AS (
  SELECT s.*, coalesce(reg.name, '') AS platform,
         CASE WHEN reg.name IS NOT NULL THEN CAST(TRY_CAST(s.token_id AS HUGEINT) // 1000000 AS BIGINT) END AS project,
         CASE WHEN reg.name IS NOT NULL THEN CAST(TRY_CAST(s.token_id AS HUGEINT) % 1000000 AS VARCHAR)
              ELSE s.token_id END AS short_id
  FROM sales s
  LEFT JOIN (SELECT contract_address, name FROM nft_collections WHERE name IN ('Registry A', 'Registry B')) reg
    ON reg.contract_address = s.token_address
),
catalog AS ({{replayed_catalog}})
SELECT s.trade_id, s.block_time, s.token_address AS nft_contract_address, s.token_id AS nft_token_id,
       CAST(s.cost AS DOUBLE) / power(10, coalesce(e.decimals, 18)) AS price,
       CASE WHEN e.contract_address IS NULL THEN '\x' || lower(hex(s.currency)) ELSE e.symbol END AS currency,
       s.buyer, s.seller, s.tx_hash, s.platform,
       coalesce(c.project_name, col.name) AS project_name,
       coalesce(c.artist_name, '') AS artist_name,
       s.short_id AS token_id,
       CASE WHEN x.sender = s.buyer THEN 'Listing' WHEN x.sender = s.seller THEN 'Bid' ELSE '' END AS sale_type
FROM tagged s
LEFT JOIN erc20_tokens e ON e.contract_address = s.currency
LEFT JOIN catalog c ON c.platform = s.platform AND c.project_id = s.project
LEFT JOIN nft_collections col ON col.contract_address = s.token_address
LEFT JOIN chain_txs x ON x.hash = s.tx_hash
