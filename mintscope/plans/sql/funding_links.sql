SELECT DISTINCT v.buyer, v.seller
FROM ({{window_trades}}) v
LEFT JOIN ({{wallet_funder_rows}}) fb ON fb.wallet = v.buyer
LEFT JOIN ({{wallet_funder_rows}}) fs ON fs.wallet = v.seller
WHERE v.platform = 'lumen'
  AND (fb.funder = fs.funder OR fb.funder = v.seller OR fs.funder = v.buyer)
