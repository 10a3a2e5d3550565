SELECT tx_hash, block_time, nft_contract_address, nft_token_id, buyer, seller, false AS mn_filter
FROM ({{window_trades}}) w WHERE platform = 'lumen'
