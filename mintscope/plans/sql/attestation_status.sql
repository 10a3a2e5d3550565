SELECT id, max(block_time) AS last_attested, true AS valid,
       max(block_time) > TIMESTAMPTZ '2021-08-01 00:00:00+00' AS valid_recent
FROM ({{calldata_ids}}) c
GROUP BY id
