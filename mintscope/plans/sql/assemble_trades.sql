SELECT p.trade_id, p.block_time, p.tx_hash, p.buyer, p.seller, p.cost, p.currency,
       t.token_address, t.token_id
FROM market_payments p
LEFT JOIN market_tokens t ON t.tx_hash = p.tx_hash AND t.trade_id = p.trade_id
