SELECT unnest(['table', 'text']) AS sink, seq, name, age FROM people
