SELECT CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, nft_contract_address, nft_token_id,
       count(*) AS sales
FROM ({{window_trades}}) w
WHERE platform = 'lumen'
  AND nft_contract_address IN (SELECT contract_address FROM nft_collections WHERE erc_standard = 'erc721')
GROUP BY 1, 2, 3
HAVING count(*) >= 3
