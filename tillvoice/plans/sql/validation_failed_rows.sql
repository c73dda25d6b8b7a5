-- uses: failures
SELECT * EXCLUDE (day) FROM failures
