-- uses: count_tokens
SELECT * FROM count_tokens WHERE rank <= 10
