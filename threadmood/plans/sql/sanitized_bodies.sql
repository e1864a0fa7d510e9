-- uses: cleaned_bodies
SELECT body,
       array_to_string(tokens, ' ') AS parsed_text, array_to_string(unigrams, ' ') AS unigrams,
       array_to_string(bigrams, ' ') AS bigrams, array_to_string(trigrams, ' ') AS trigrams
FROM cleaned_bodies
