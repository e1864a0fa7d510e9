-- uses: us_states
SELECT id, state FROM forum_comments JOIN us_states ON state = author_flair_text
