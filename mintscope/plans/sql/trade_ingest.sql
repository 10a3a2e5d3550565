SELECT CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, tx_hash, block_time, platform,
       nft_contract_address, nft_token_id, buyer, seller, original_amount, currency_contract,
       usd_amount, min(ingested_at) AS ingested_at
FROM nft_trades
GROUP BY ALL
