WITH flagged AS ({{both_venues}}),
frame AS (
  SELECT p.platform, r.rule
  FROM (VALUES ('lumen'), ('quartz')) p(platform)
  CROSS JOIN (VALUES ('mt'), ('sb'), ('lv'), ('hp'), ('wf'), ('mn'), ('any'), ('none')) r(rule)
),
hits AS (
  SELECT f.platform, r.rule, f.usd_amount
  FROM flagged f
  JOIN frame r ON r.platform = f.platform
   AND ((r.rule = 'mt' AND f.mt_filter) OR (r.rule = 'sb' AND f.sb_filter)
        OR (r.rule = 'lv' AND f.lv_filter) OR (r.rule = 'hp' AND f.hp_filter)
        OR (r.rule = 'wf' AND f.wf_filter) OR (r.rule = 'mn' AND f.mn_filter)
        OR (r.rule = 'any' AND f.any_filter) OR (r.rule = 'none' AND NOT f.any_filter))
)
SELECT r.platform, r.rule, count(h.rule) AS trades, sum(h.usd_amount) AS usd_volume
FROM frame r LEFT JOIN hits h ON h.platform = r.platform AND h.rule = r.rule
GROUP BY 1, 2
