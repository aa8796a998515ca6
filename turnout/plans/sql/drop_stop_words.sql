-- uses: drop_numeric_tokens
SELECT * FROM drop_numeric_tokens WHERE word NOT IN ('a', 'and', 'for', 'to', 'the', 'you', 'in')
