-- uses: enrich_tunes, load_telemetry
SELECT receiver_id, n_enriched, n_startups, n_enriched * n_startups AS n_combined,
       n_enriched * n_startups / sum(n_enriched * n_startups) OVER () AS combined_share
FROM (SELECT receiver_id, count(*) AS n_enriched FROM enrich_tunes GROUP BY ALL)
JOIN (SELECT receiver_id, count(*) AS n_startups FROM load_telemetry GROUP BY ALL)
    USING (receiver_id)
