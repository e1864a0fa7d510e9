SELECT id, link_id, substr(link_id, 4) AS submission_id FROM forum_comments
