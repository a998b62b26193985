-- uses: enrich_tunes
SELECT * FROM enrich_tunes
