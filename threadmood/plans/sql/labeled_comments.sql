-- uses: read_labels
SELECT c.id, c.body, l.positive, l.negative
FROM forum_comments c JOIN read_labels l ON l.input_id = c.id
