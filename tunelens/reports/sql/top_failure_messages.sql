-- uses: tunes
SELECT device_type,
       row_number() OVER (
           PARTITION BY device_type ORDER BY count(*) DESC, status_message NULLS LAST
       )::INT AS place,
       status_message, count(*) AS n_failures,
       count(DISTINCT nullif(receiver_id, '')) AS n_receivers,
       count(*) / sum(count(*)) OVER (PARTITION BY device_type) AS failure_share
FROM tunes
WHERE tune_status = 'FAILURE'
GROUP BY device_type, status_message
QUALIFY place <= 5
