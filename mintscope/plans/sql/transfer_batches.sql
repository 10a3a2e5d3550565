SELECT tx_hash, contract_address, sender,
       list(token_id ORDER BY length(token_id), token_id) AS token_ids,
       count(token_id) AS n
FROM nft_transfers
WHERE tx_hash IN (SELECT tx_hash FROM ({{router_call_rows}}))
GROUP BY tx_hash, contract_address, sender
