SELECT id, translate(lower(body), chr(9) || chr(10), '  ') AS text FROM forum_comments
