-- uses: model_frame
SELECT receiver_id, ('0x' || md5('35262:' || receiver_id)[:8])::BIGINT AS hash_value,
       if(hash_value / 4294967296 < 0.7, 'train', 'test') AS split,
       count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive
FROM model_frame
GROUP BY receiver_id
