-- uses: flat_events, load_exclusions
WITH taken AS (
    SELECT *, split_part(raw_url, '?', 1) AS channel FROM flat_events
    WHERE event_time IS NOT NULL AND receiver_id <> ''
      AND receiver_id NOT IN (SELECT receiver_id FROM load_exclusions)
), viewings AS (
    SELECT receiver_id, channel, event_time AS since,
           least(event_time + INTERVAL 30 MINUTE,
                 (SELECT min(event_time) FROM taken AS later
                  WHERE later.receiver_id = own.receiver_id AND later.event_time > own.event_time))
               AS until
    FROM taken AS own
    WHERE delivery_medium = 'IP' AND asset_class = 'LINEAR_TV' AND tune_status = 'SUCCESS'
      AND raw_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY receiver_id, event_time
                               ORDER BY event_id DESC NULLS LAST, channel DESC) = 1
), parts AS (
    SELECT channel, receiver_id,
           time_bucket(INTERVAL 15 MINUTE, since) + step * INTERVAL 15 MINUTE AS window_start,
           greatest(since, window_start) AS low,
           least(until, window_start + INTERVAL 15 MINUTE) AS high
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM viewings)
    WHERE low < high
)
SELECT channel, window_start, count(DISTINCT receiver_id) AS n_receivers,
       sum(epoch_us(high) - epoch_us(low)) / 1e6 AS viewing_seconds,
       max((SELECT count(*) FROM parts AS other
            WHERE other.channel = own.channel AND other.window_start = own.window_start
              AND other.low <= own.low AND own.low < other.high)) AS peak_receivers
FROM parts AS own
GROUP BY channel, window_start
