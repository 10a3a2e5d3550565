WITH calls AS (SELECT DISTINCT tx_hash FROM ({{router_call_rows}})),
flows AS (
  SELECT t.tx_hash, t.sender, t.recipient, sum(t.value) AS value
  FROM call_traces t JOIN calls c ON c.tx_hash = t.tx_hash
  WHERE t.call_type = 'call' AND t.success AND t.tx_success
  GROUP BY 1, 2, 3
),
pools AS ({{pool_attributes}}),
edges AS (
  SELECT f.*, p.pool FROM flows f
  JOIN (SELECT DISTINCT pool FROM pools) p ON f.sender = p.pool OR f.recipient = p.pool
),
net AS (
  SELECT e.tx_hash, e.pool,
         coalesce(sum(CASE WHEN e.recipient = e.pool THEN e.value END), 0)
         - coalesce(sum(CASE WHEN e.sender = e.pool AND e.recipient NOT IN (p.fee_recipient, p.asset_recipient)
                             THEN e.value END), 0) AS net,
         coalesce(sum(CASE WHEN e.sender = e.pool AND e.recipient = p.fee_recipient THEN e.value END), 0) AS fees
  FROM edges e JOIN pools p ON p.pool = e.pool GROUP BY 1, 2
),
swaps AS (SELECT tx_hash, min(block_time) AS block_time, max(buyer) AS buyer
          FROM ({{router_swaps}}) GROUP BY tx_hash)
SELECT s.block_time, b.contract_address AS nft_contract_address,
       unnest(b.token_ids) AS nft_token_id,
       s.buyer, p.asset_recipient AS seller, p.pool AS pair_address,
       CAST(CAST(n.net AS HUGEINT) // b.n AS DECIMAL(38, 0)) AS eth_amount_raw,
       CAST(CAST(n.fees AS HUGEINT) // b.n AS DECIMAL(38, 0)) AS eth_fees_raw,
       b.tx_hash
FROM ({{transfer_batches}}) b
JOIN net n ON n.tx_hash = b.tx_hash AND n.pool = b.sender
JOIN swaps s ON s.tx_hash = b.tx_hash
JOIN pools p ON p.pool = b.sender
