SELECT c.nft_contract_address, coalesce(b.baseline_usd, 0) AS baseline_usd
FROM (SELECT DISTINCT nft_contract_address FROM ({{window_trades}}) WHERE platform = 'lumen') c
LEFT JOIN (SELECT nft_contract_address, sum(usd_amount) AS baseline_usd
           FROM ({{window_trades}}) WHERE platform IN ('harbor', 'harbor_pro') GROUP BY 1) b
  ON b.nft_contract_address = c.nft_contract_address
WHERE coalesce(b.baseline_usd, 0) < 100
