-- Characters above U+FFFF count as their two UTF-16 code units.
WITH hashed AS (
    SELECT seq, user_id, list_reduce(
        flatten(list_transform(regexp_extract_all(coalesce(user_id, ''), '(?s).'), lambda c: if(
            unicode(c) < 65536, [unicode(c)], [55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024]
        )))::BIGINT[],
        lambda hash, unit: (31 * hash + unit) % 4294967296, 0::BIGINT) AS unsigned,
        (((unsigned - if(unsigned >= 2147483648, 4294967296, 0)) % 12 + 12) % 12)::INTEGER AS partition_no
    FROM cart_events
)
SELECT seq, user_id, partition_no FROM hashed
