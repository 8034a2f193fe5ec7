SELECT line AS line_text, count(*) AS copies, strlen(line) AS line_bytes
FROM (SELECT unnest(regexp_split_to_array(line_text || chr(10), '\r\n|\r|\n')[:-2]) AS line FROM server_log_lines)
GROUP BY line
