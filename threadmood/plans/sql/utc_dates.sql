-- The UTC date of each distinct time of writing within the years 1 to 9999.
-- uses: dump_records
SELECT created_utc AS time, make_timestamp(try(created_utc * 1000000))::DATE AS date
FROM (SELECT created_utc FROM forum_comments UNION SELECT created_utc FROM dump_records)
WHERE created_utc BETWEEN -62135596800 AND 253402300799
