-- uses: comments
SELECT id, stripped AS text FROM comments
