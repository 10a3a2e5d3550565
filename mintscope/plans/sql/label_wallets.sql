SELECT w.wallet,
       coalesce(l.label, concat_ws('', '0x', substr(lower(hex(w.wallet)), 1, 3), '..',
                                   right(lower(hex(w.wallet)), 3))) AS name
FROM (SELECT buyer AS wallet FROM market_payments UNION SELECT seller FROM market_payments) w
LEFT JOIN ({{wallet_display}}) l ON l.address = w.wallet
WHERE w.wallet IS NOT NULL
