SELECT t.trade_id, t.token_id, coalesce(c.name, '') AS platform,
       CASE WHEN c.name IS NOT NULL THEN CAST(TRY_CAST(t.token_id AS HUGEINT) // 1000000 AS BIGINT) END AS project_id,
       CASE WHEN c.name IS NOT NULL THEN CAST(TRY_CAST(t.token_id AS HUGEINT) % 1000000 AS BIGINT) END AS edition
FROM market_tokens t
LEFT JOIN nft_collections c ON c.contract_address = t.token_address
                           AND c.name IN ('Registry A', 'Registry B')
