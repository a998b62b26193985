-- uses: tunes
SELECT company_name, len(sorted) AS n_tunes,
       sorted[(50 * n_tunes + 99) // 100] AS p50,
       sorted[(90 * n_tunes + 99) // 100] AS p90,
       sorted[(99 * n_tunes + 99) // 100] AS p99,
       sorted[n_tunes] AS max_latency
FROM (SELECT company_name, list(latency ORDER BY latency) AS sorted
      FROM tunes WHERE tune_status = 'SUCCESS' AND latency >= 0 GROUP BY company_name)
