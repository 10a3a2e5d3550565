WITH m AS ({{market_trades}})
SELECT platform, CAST(TRY_CAST(nft_token_id AS HUGEINT) // 1000000 AS BIGINT) AS project,
       project_name, artist_name, count(*) AS sales, sum(price) AS volume,
       count(DISTINCT buyer) AS buyers
FROM m WHERE platform <> ''
GROUP BY 1, 2, 3, 4
