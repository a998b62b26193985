-- uses: tunes
SELECT * EXCLUDE (landing_day) FROM tunes WHERE landing_day = DATE '2017-11-28'
