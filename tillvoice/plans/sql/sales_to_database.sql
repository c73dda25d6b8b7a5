-- uses: typed_lines
SELECT count(*) AS row_count FROM typed_lines WHERE is_stored
