-- The pattern cuts the payload's hex digits into UTF-8 sequences, whole or broken off; a broken one becomes U+FFFD.
WITH decoded AS (
    SELECT DISTINCT partition_id, log_offset, ingest_ts, array_to_string(list_transform(
        regexp_extract_all(hex(payload),
            '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F48.|F[123][89AB].)(?:[89AB].){0,2}|..'),
        lambda digits: coalesce(try(decode(unhex(digits))), chr(65533))), '') AS message
    FROM topic_messages
    WHERE topic = 'people'
), parsed AS (
    SELECT *, string_split(message, ',') AS fields,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS INTEGER) END AS age
    FROM decoded
)
SELECT partition_id, log_offset, CASE WHEN age IS NOT NULL THEN fields[1] END AS name, age,
       CASE WHEN fields[2] IS NULL THEN 'missing_field' WHEN age IS NULL THEN 'bad_age' ELSE 'ok' END AS status
FROM parsed
