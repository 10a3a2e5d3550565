WITH flagged AS ({{both_venues}})
SELECT f.platform, f.nft_contract_address, c.name,
       count(*) AS trades,
       count(*) FILTER (WHERE f.any_filter) AS flagged,
       coalesce(sum(f.usd_amount), 0) AS usd_volume,
       coalesce(sum(f.usd_amount) FILTER (WHERE f.any_filter), 0) AS flagged_usd
FROM flagged f
LEFT JOIN nft_collections c ON c.contract_address = f.nft_contract_address
GROUP BY f.platform, f.nft_contract_address, c.name
