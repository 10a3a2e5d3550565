SELECT pool, nft_contract,
       CASE WHEN asset_recipient = unhex(repeat('00', 20)) THEN pool ELSE asset_recipient END AS asset_recipient,
       contract_address AS fee_recipient
FROM decoded_calls
WHERE method = 'createPairETH' AND success
