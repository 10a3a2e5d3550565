WITH calls AS (
  SELECT hash, block_time, rpad(substr(hex(data), 69, 4), 4, '0') AS digits
  FROM chain_txs
  WHERE recipient IN ({{registry_address}})
    AND substr(hex(data), 1, 8) = 'F414A308'
    AND block_time < TIMESTAMPTZ '2022-08-01 00:00:00+00'
)
SELECT hash, block_time,
       CAST((instr('0123456789ABCDEF', substr(digits, 1, 1)) - 1) * 4096
          + (instr('0123456789ABCDEF', substr(digits, 2, 1)) - 1) * 256
          + (instr('0123456789ABCDEF', substr(digits, 3, 1)) - 1) * 16
          + (instr('0123456789ABCDEF', substr(digits, 4, 1)) - 1) AS BIGINT) AS id
FROM calls
