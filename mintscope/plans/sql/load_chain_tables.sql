SELECT table_name, rows_read, rows_valid, rows_read - rows_valid AS rows_invalid FROM (
SELECT 'nft_trades' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE tx_hash IS NOT NULL AND octet_length(tx_hash) = 32
         AND block_time IS NOT NULL AND platform IS NOT NULL AND ingested_at IS NOT NULL
         AND nft_contract_address IS NOT NULL AND octet_length(nft_contract_address) = 20
         AND nft_token_id IS NOT NULL AND regexp_full_match(nft_token_id, '[0-9]+')
         AND currency_contract IS NOT NULL AND octet_length(currency_contract) = 20
         AND (buyer IS NULL OR octet_length(buyer) = 20)
         AND (seller IS NULL OR octet_length(seller) = 20)) AS rows_valid
FROM nft_trades
UNION ALL
SELECT 'market_payments', count(*),
       count(*) FILTER (WHERE trade_id IS NOT NULL AND block_time IS NOT NULL AND cost IS NOT NULL
         AND tx_hash IS NOT NULL AND octet_length(tx_hash) = 32
         AND buyer IS NOT NULL AND octet_length(buyer) = 20
         AND seller IS NOT NULL AND octet_length(seller) = 20
         AND currency IS NOT NULL AND octet_length(currency) = 20)
FROM market_payments
UNION ALL
SELECT 'market_tokens', count(*),
       count(*) FILTER (WHERE trade_id IS NOT NULL AND tx_hash IS NOT NULL AND octet_length(tx_hash) = 32
         AND token_address IS NOT NULL AND octet_length(token_address) = 20
         AND token_id IS NOT NULL AND regexp_full_match(token_id, '[0-9]+'))
FROM market_tokens
UNION ALL
SELECT 'chain_txs', count(*),
       count(*) FILTER (WHERE hash IS NOT NULL AND octet_length(hash) = 32 AND block_number IS NOT NULL
         AND block_time IS NOT NULL AND value IS NOT NULL AND success IS NOT NULL AND data IS NOT NULL
         AND sender IS NOT NULL AND octet_length(sender) = 20
         AND (recipient IS NULL OR octet_length(recipient) = 20))
FROM chain_txs
UNION ALL
SELECT 'call_traces', count(*),
       count(*) FILTER (WHERE tx_hash IS NOT NULL AND octet_length(tx_hash) = 32
         AND trace_address IS NOT NULL AND value IS NOT NULL AND call_type IS NOT NULL
         AND success IS NOT NULL AND tx_success IS NOT NULL
         AND sender IS NOT NULL AND octet_length(sender) = 20
         AND recipient IS NOT NULL AND octet_length(recipient) = 20)
FROM call_traces
UNION ALL
SELECT 'nft_transfers', count(*),
       count(*) FILTER (WHERE tx_hash IS NOT NULL AND octet_length(tx_hash) = 32
         AND block_time IS NOT NULL AND log_index IS NOT NULL
         AND contract_address IS NOT NULL AND octet_length(contract_address) = 20
         AND sender IS NOT NULL AND octet_length(sender) = 20
         AND recipient IS NOT NULL AND octet_length(recipient) = 20
         AND token_id IS NOT NULL AND regexp_full_match(token_id, '[0-9]+'))
FROM nft_transfers
UNION ALL
SELECT 'decoded_calls', count(*),
       count(*) FILTER (WHERE contract_address IS NOT NULL AND octet_length(contract_address) = 20
         AND method IS NOT NULL AND block_number IS NOT NULL AND block_time IS NOT NULL
         AND tx_hash IS NOT NULL AND octet_length(tx_hash) = 32
         AND trace_address IS NOT NULL AND success IS NOT NULL
         AND (nft_contract IS NULL OR octet_length(nft_contract) = 20)
         AND (pool IS NULL OR octet_length(pool) = 20)
         AND (asset_recipient IS NULL OR octet_length(asset_recipient) = 20))
FROM decoded_calls
UNION ALL
SELECT 'royalty_updates', count(*),
       count(*) FILTER (WHERE collection IS NOT NULL AND octet_length(collection) = 20
         AND fee IS NOT NULL AND block_time IS NOT NULL AND block_number IS NOT NULL
         AND tx_hash IS NOT NULL AND octet_length(tx_hash) = 32 AND log_index IS NOT NULL)
FROM royalty_updates
UNION ALL
SELECT 'address_labels', count(*),
       count(*) FILTER (WHERE address IS NOT NULL AND octet_length(address) = 20
         AND kind IS NOT NULL AND label IS NOT NULL)
FROM address_labels
UNION ALL
SELECT 'erc20_tokens', count(*),
       count(*) FILTER (WHERE contract_address IS NOT NULL AND octet_length(contract_address) = 20
         AND decimals IS NOT NULL)
FROM erc20_tokens
UNION ALL
SELECT 'nft_collections', count(*),
       count(*) FILTER (WHERE contract_address IS NOT NULL AND octet_length(contract_address) = 20
         AND symbol IS NOT NULL)
FROM nft_collections
UNION ALL
SELECT 'usd_prices', count(*),
       count(*) FILTER (WHERE contract_address IS NOT NULL AND octet_length(contract_address) = 20
         AND minute IS NOT NULL AND price IS NOT NULL)
FROM usd_prices
) counts
