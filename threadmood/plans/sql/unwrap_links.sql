-- uses: unwrapped_bodies
SELECT c.id, u.text, u.n_links
FROM forum_comments c LEFT JOIN unwrapped_bodies u USING (body)
