SELECT id, body, sentiment AS label FROM forum_comments JOIN comment_labels ON input_id = id
