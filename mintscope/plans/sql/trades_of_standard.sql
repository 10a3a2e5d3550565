SELECT tx_hash, block_time, platform, nft_contract_address, nft_token_id, buyer, seller
FROM (SELECT DISTINCT * FROM nft_trades) t
WHERE t.nft_contract_address IN (SELECT contract_address FROM nft_collections WHERE erc_standard = 'erc721')
