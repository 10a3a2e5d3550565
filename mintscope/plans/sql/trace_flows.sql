SELECT t.tx_hash, t.sender, t.recipient, sum(t.value) AS value
FROM call_traces t
JOIN ({{router_call_rows}}) c ON c.tx_hash = t.tx_hash
WHERE t.call_type = 'call' AND t.success AND t.tx_success
GROUP BY t.tx_hash, t.sender, t.recipient
