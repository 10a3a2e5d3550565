SELECT t.trade_id, t.tx_hash, t.token_address, t.token_id, coalesce(c.name, '') AS platform
FROM market_tokens t
LEFT JOIN nft_collections c ON c.contract_address = t.token_address
                           AND c.name IN ('Registry A', 'Registry B')
