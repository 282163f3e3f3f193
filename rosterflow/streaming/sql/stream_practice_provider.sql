-- uses: top_care
SELECT * FROM top_care
