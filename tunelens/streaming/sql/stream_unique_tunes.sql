-- uses: tunes
SELECT DISTINCT * EXCLUDE (landing_day, landed_at) FROM tunes
