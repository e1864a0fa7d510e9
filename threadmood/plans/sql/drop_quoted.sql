SELECT * FROM forum_comments WHERE left(body, 3) <> '&gt'
