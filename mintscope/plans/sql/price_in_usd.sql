SELECT t.tx_hash, t.block_time, t.nft_contract_address, t.nft_token_id,
       CAST(t.original_amount AS DOUBLE) / power(10, e.decimals) AS amount,
       e.symbol AS currency,
       p.price AS usd_price,
       CAST(t.original_amount AS DOUBLE) / power(10, e.decimals) * p.price AS usd_amount
FROM (SELECT DISTINCT * FROM nft_trades) t
LEFT JOIN erc20_tokens e ON e.contract_address = t.currency_contract
LEFT JOIN usd_prices p ON p.contract_address = t.currency_contract
                      AND p.minute = date_trunc('minute', t.block_time)
