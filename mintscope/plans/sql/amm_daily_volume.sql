SELECT CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, nft_contract_address,
       count(*) AS items, CAST(sum(eth_amount_raw) AS DECIMAL(38, 0)) AS eth_raw,
       CAST(sum(eth_fees_raw) AS DECIMAL(38, 0)) AS fees_raw, count(DISTINCT buyer) AS buyers
FROM ({{amm_swaps}}) s
GROUP BY 1, 2
