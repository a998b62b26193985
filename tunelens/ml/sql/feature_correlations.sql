-- uses: model_frame
WITH variables(position, name) AS (
    VALUES (1, 'label'), (2, 'latency'), (3, 'courtesy_ind'), (4, 'total_payment'),
           (5, 'number_of_adults_unit'), (6, 'demo_fiber')
), points AS (
    SELECT [label, latency, courtesy_ind, total_payment, number_of_adults_unit, demo_fiber] AS point
    FROM model_frame
)
SELECT a.name AS feature_a, b.name AS feature_b, count(point) AS n_rows,
       nullif(corr(point[a.position], point[b.position]), 'NaN'::DOUBLE) AS correlation
FROM variables a JOIN variables b ON a.position < b.position LEFT JOIN points ON true
GROUP BY ALL
