-- Each distinct body's tokens, before and after its contractions are restored.
-- uses: unwrapped_bodies, contracted_forms
WITH split AS (
    SELECT body,
           regexp_extract_all(text, '[a-z0-9](?:[^ ]*[a-z0-9])?|[.,;:?!_\p{L}\p{N}]') AS tokens
    FROM unwrapped_bodies
), contractions AS (
    SELECT map_from_entries(list((replace(form, chr(39), ''), form))) AS forms
    FROM contracted_forms
)
SELECT body, tokens, [coalesce(forms[token], token) FOR token IN tokens] AS restored
FROM (SELECT *, (SELECT forms FROM contractions) AS forms FROM split)
