-- The pattern cuts the payload's hex digits into UTF-8 sequences, whole or broken off; a broken one becomes U+FFFD.
WITH decoded AS (
    SELECT DISTINCT partition_id, log_offset, ingest_ts, array_to_string(list_transform(
        regexp_extract_all(hex(payload),
            '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F48.|F[123][89AB].)(?:[89AB].){0,2}|..'),
        lambda digits: coalesce(try(decode(unhex(digits))), chr(65533))), '') AS message
    FROM topic_messages
    WHERE topic = 'events'
)
SELECT partition_id, log_offset, fields[1] AS event_type, fields[2] AS user_id, fields[3] AS sku,
       fields[4]::INTEGER AS quantity, make_timestamptz(fields[5]::BIGINT * 1000) AS ts
FROM (SELECT *, string_split(message, ',') AS fields FROM decoded)
WHERE fields[1] IN ('AddToShoppingCartEvent', 'RemovedFromShoppingCartEvent') AND fields[2] != '' AND fields[3] != ''
  AND regexp_full_match(fields[4], '[0-9]{1,9}') AND regexp_full_match(fields[5], '[0-9]{1,13}')
