-- Each distinct body's finished tokens, clauses, n-grams and distinct model terms.
-- uses: tokenized_bodies
WITH parsed AS (
    SELECT body, [token FOR token IN restored IF NOT regexp_matches(
        token, '(?s)https?://[\p{L}\p{N}_].*\.[\p{L}\p{N}_]|^www.[\p{L}\p{N}_]+.[\p{L}\p{N}_]'
    )] AS tokens
    FROM tokenized_bodies
), cut AS (
    SELECT body, tokens, [
        regexp_extract_all(clause, '[^ ]+')
        FOR clause IN regexp_split_to_array(
            ' ' || array_to_string(tokens, '  ') || ' ', ' [.,;:?!] '
        )
        IF replace(clause, ' ', '') <> ''
    ] AS clauses
    FROM parsed
), grams AS (
    SELECT body, tokens, clauses, flatten(clauses) AS unigrams,
           flatten([
               [c[i] || '_' || c[i + 1] FOR i IN range(1, len(c))] FOR c IN clauses
           ]) AS bigrams,
           flatten([
               [c[i] || '_' || c[i + 1] || '_' || c[i + 2] FOR i IN range(1, len(c) - 1)]
               FOR c IN clauses
           ]) AS trigrams
    FROM cut
)
SELECT *, list_distinct(unigrams || bigrams) AS terms FROM grams
