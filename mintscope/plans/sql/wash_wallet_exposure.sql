WITH flagged AS ({{both_venues}}),
parties AS (
  SELECT platform, any_filter, usd_amount, buyer AS wallet FROM flagged
  UNION ALL
  SELECT platform, any_filter, usd_amount, seller FROM flagged
  WHERE seller IS DISTINCT FROM buyer
)
SELECT platform, wallet, count(*) AS trades,
       count(*) FILTER (WHERE any_filter) AS flagged,
       coalesce(sum(usd_amount) FILTER (WHERE any_filter), 0) AS flagged_usd
FROM parties WHERE wallet IS NOT NULL
GROUP BY platform, wallet
