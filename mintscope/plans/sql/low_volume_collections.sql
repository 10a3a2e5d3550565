SELECT c.nft_contract_address, b.baseline_usd
FROM (SELECT DISTINCT nft_contract_address FROM ({{window_trades}}) WHERE platform = 'lumen') c
JOIN (SELECT nft_contract_address, sum(usd_amount) AS baseline_usd
      FROM ({{window_trades}}) WHERE platform IN ('harbor', 'harbor_pro') GROUP BY 1) b
  ON b.nft_contract_address = c.nft_contract_address
WHERE b.baseline_usd < 100
