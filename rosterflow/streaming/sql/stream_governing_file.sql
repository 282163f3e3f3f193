-- uses: governing_file
SELECT * FROM governing_file
