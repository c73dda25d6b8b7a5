-- uses: languages
SELECT id, detected, lang FROM languages
