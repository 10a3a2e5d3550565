SELECT p.trade_id, CAST(p.cost AS DOUBLE) / power(10, coalesce(e.decimals, 18)) AS amount,
       CASE WHEN e.contract_address IS NULL THEN '\x' || lower(hex(p.currency)) ELSE e.symbol END AS currency
FROM market_payments p
LEFT JOIN erc20_tokens e ON e.contract_address = p.currency
