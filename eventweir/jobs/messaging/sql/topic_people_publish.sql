SELECT seq, 'people' AS topic, hex(encode(name || ',' || age)) AS payload_hex
FROM people
WHERE name IS NOT NULL AND age IS NOT NULL
