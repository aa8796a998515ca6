-- uses: tokenize_descriptions
SELECT * FROM tokenize_descriptions WHERE word NOT SIMILAR TO '[0-9]+'
