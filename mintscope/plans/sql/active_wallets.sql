SELECT DISTINCT wallet FROM (
  SELECT buyer AS wallet FROM ({{window_trades}}) WHERE platform IN ('lumen', 'quartz')
  UNION ALL
  SELECT seller FROM ({{window_trades}}) WHERE platform IN ('lumen', 'quartz')
) x WHERE wallet IS NOT NULL
