SELECT platform, CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS trades,
       sum(usd_amount) AS usd_volume
FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM nft_trades) t
GROUP BY 1, 2
