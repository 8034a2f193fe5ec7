SELECT name, age, seq FROM people WHERE name != '' QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1
