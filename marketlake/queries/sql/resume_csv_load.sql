SELECT * EXCLUDE (ragged, texts, lacks, complete) FROM @price_lines WHERE NOT ragged
