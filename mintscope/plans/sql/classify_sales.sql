SELECT p.trade_id,
       CASE WHEN x.sender = p.buyer THEN 'Listing' WHEN x.sender = p.seller THEN 'Bid' ELSE '' END AS sale_type
FROM market_payments p
LEFT JOIN chain_txs x ON x.hash = p.tx_hash
