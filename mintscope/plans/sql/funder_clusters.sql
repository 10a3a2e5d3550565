WITH funders AS ({{wallet_funder_rows}}),
trades AS (SELECT * FROM ({{window_trades}}) w WHERE platform IN ('lumen', 'quartz')),
linked AS (
  SELECT t.*, fb.funder AS fb, fs.funder AS fs FROM trades t
  LEFT JOIN funders fb ON fb.wallet = t.buyer
  LEFT JOIN funders fs ON fs.wallet = t.seller
),
touches AS (
  SELECT fb AS funder, fb = fs AS inside FROM linked WHERE fb IS NOT NULL
  UNION ALL
  SELECT fs, false FROM linked WHERE fs IS NOT NULL AND fs IS DISTINCT FROM fb
)
SELECT s.funder, s.wallets, coalesce(c.trades, 0) AS trades, coalesce(c.internal_trades, 0) AS internal_trades
FROM (SELECT funder, count(*) AS wallets FROM funders GROUP BY funder) s
LEFT JOIN (SELECT funder, count(*) AS trades, count(*) FILTER (WHERE inside) AS internal_trades
           FROM touches GROUP BY funder) c ON c.funder = s.funder
