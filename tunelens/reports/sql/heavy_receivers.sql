-- uses: flat_events, load_exclusions
SELECT *, receiver_id IN (SELECT receiver_id FROM load_exclusions) AS listed
FROM (SELECT landing_day, receiver_id, count(*) AS est_events,
             (sum(count(*)) OVER (PARTITION BY landing_day))::BIGINT AS n_day
      FROM flat_events WHERE receiver_id <> '' GROUP BY landing_day, receiver_id)
WHERE est_events >= 0.002 * n_day
