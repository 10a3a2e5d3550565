WITH m AS ({{market_trades}}),
buys AS (SELECT buyer AS wallet, sum(price) AS v, count(*) AS n FROM m GROUP BY 1),
sells AS (SELECT seller AS wallet, sum(price) AS v, count(*) AS n FROM m GROUP BY 1)
SELECT coalesce(b.wallet, s.wallet) AS wallet,
       coalesce(b.v, 0) AS buy_volume, coalesce(s.v, 0) AS sell_volume,
       coalesce(b.v, 0) + coalesce(s.v, 0) AS total_volume,
       coalesce(b.n, 0) + coalesce(s.n, 0) AS trades
FROM buys b FULL OUTER JOIN sells s ON s.wallet = b.wallet
WHERE coalesce(b.wallet, s.wallet) IS NOT NULL
