-- uses: backfill_enriched_days
SELECT DISTINCT * EXCLUDE (landing_day) FROM backfill_enriched_days
