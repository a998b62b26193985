-- uses: firmware_history
SELECT previous_version, firmware_version, count(*) AS n_changes,
       count(DISTINCT receiver_id) AS n_receivers,
       sum(earlier_tunes)::BIGINT AS tunes_before, sum(n_tunes)::BIGINT AS tunes_after,
       sum(earlier_failures) / tunes_before AS failure_rate_before,
       sum(n_failures) / tunes_after AS failure_rate_after
FROM (SELECT *, lag(n_tunes) OVER history AS earlier_tunes,
             lag(n_failures) OVER history AS earlier_failures
      FROM firmware_history
      WINDOW history AS (PARTITION BY receiver_id ORDER BY period_no))
WHERE period_no > 1
GROUP BY previous_version, firmware_version
