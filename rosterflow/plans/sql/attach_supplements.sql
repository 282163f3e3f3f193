-- uses: enriched_roster
SELECT * EXCLUDE (top_tin, tin_em_count, top_npi, npi_em_count) FROM enriched_roster
