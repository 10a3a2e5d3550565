SELECT c.nft_contract_address, 10 * m.top_usd AS cutoff_usd
FROM (SELECT DISTINCT nft_contract_address FROM ({{window_trades}}) WHERE platform = 'lumen') c
JOIN ({{latest_royalty_rows}}) r ON r.collection = c.nft_contract_address AND r.fee = 0
JOIN (SELECT nft_contract_address, max(usd_amount) AS top_usd
      FROM ({{window_trades}}) WHERE platform IN ('harbor', 'harbor_pro') GROUP BY 1) m
  ON m.nft_contract_address = c.nft_contract_address
WHERE m.top_usd IS NOT NULL
