-- uses: read_labels
SELECT input_id AS id, sentiment AS label, positive, negative FROM read_labels
