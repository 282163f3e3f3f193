-- uses: id_crosswalk
SELECT * FROM id_crosswalk
