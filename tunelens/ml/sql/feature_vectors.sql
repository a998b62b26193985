-- uses: model_frame, receiver_split, category_index
WITH layout(feature, position, numbers_before) AS (
    VALUES ('device_type', 1, 0), ('tune_status', 2, 0), ('status_message', 3, 0), ('state', 4, 1),
           ('city', 5, 1), ('ethnic_roll_up', 6, 2), ('dwell_type', 7, 3)
), slots AS (
    SELECT feature, level,
           (row_number() OVER (ORDER BY position, level_index) - 1 + numbers_before)::INT AS slot
    FROM category_index JOIN layout USING (feature)
    WHERE level IS NOT NULL
)
SELECT receiver_id, label, split, (SELECT count(*) + 5 FROM slots)::INT AS vector_size,
       (SELECT slot FROM slots WHERE feature = 'device_type' AND level = device_type)
           AS device_type_slot,
       (SELECT slot FROM slots WHERE feature = 'tune_status' AND level = tune_status)
           AS tune_status_slot,
       (SELECT slot FROM slots WHERE feature = 'status_message' AND level = status_message)
           AS status_message_slot,
       latency::DOUBLE AS latency,
       (SELECT slot FROM slots WHERE feature = 'state' AND level = state) AS state_slot,
       (SELECT slot FROM slots WHERE feature = 'city' AND level = city) AS city_slot,
       courtesy_ind::DOUBLE AS courtesy_ind,
       (SELECT slot FROM slots WHERE feature = 'ethnic_roll_up' AND level = ethnic_roll_up)
           AS ethnic_roll_up_slot,
       total_payment,
       (SELECT slot FROM slots WHERE feature = 'dwell_type' AND level = dwell_type)
           AS dwell_type_slot,
       number_of_adults_unit::DOUBLE AS number_of_adults_unit, demo_fiber::DOUBLE AS demo_fiber
FROM model_frame JOIN receiver_split USING (receiver_id)
