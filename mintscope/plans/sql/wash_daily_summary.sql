WITH flagged AS ({{both_venues}})
SELECT platform, day, count(*) AS trades,
       count(*) FILTER (WHERE any_filter) AS flagged,
       coalesce(sum(usd_amount), 0) AS usd_volume,
       coalesce(sum(usd_amount) FILTER (WHERE any_filter), 0) AS flagged_usd
FROM flagged
GROUP BY platform, day
