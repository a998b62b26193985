-- uses: enrich_tunes
WITH unsigned_zeros AS (
    SELECT * REPLACE (if(total_payment = 0, 0, total_payment) AS total_payment,
                      if(latitude = 0, 0, latitude) AS latitude,
                      if(longitude = 0, 0, longitude) AS longitude)
    FROM enrich_tunes
), cells AS (
    SELECT column_name, value,
           CASE WHEN column_name IN ('latency', 'zip', 'zip4', 'courtesy_ind', 'total_payment',
                                     'latitude', 'longitude', 'number_of_adults_unit', 'demo_fiber')
                THEN try_cast(value AS DOUBLE) END AS number,
           count(value) OVER (PARTITION BY column_name, value) AS holders
    FROM (SELECT COLUMNS(*)::VARCHAR FROM unsigned_zeros)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty, count(DISTINCT value) AS n_distinct,
       max(holders) AS top_count, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value
FROM cells GROUP BY column_name
