SELECT * FROM forum_comments WHERE NOT regexp_matches(body, '(^|[\s\v])[/\\]s($|[\s\v.,;:?!)])')
