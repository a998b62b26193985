-- uses: model_frame
WITH observed AS (
    SELECT feature, level, count(*) AS n, sum(label) AS ones, sum(1 - label) AS zeros
    FROM model_frame
    UNPIVOT INCLUDE NULLS (level FOR feature IN (
        device_type, company_name, tune_status, status_message, state, city, ethnic_roll_up,
        dwell_type))
    GROUP BY ALL
), expected AS (
    SELECT *, nullif(n * (SELECT avg(label) FROM model_frame), 0) AS due_ones,
           nullif(n * (SELECT avg(1 - label) FROM model_frame), 0) AS due_zeros
    FROM observed
)
SELECT feature, count(*) AS n_levels, sum(n)::BIGINT AS n_rows,
       CASE WHEN n_levels > 1
            THEN sum((ones - due_ones) ** 2 / due_ones + (zeros - due_zeros) ** 2 / due_zeros)
       END AS chi_square,
       sqrt(chi_square / n_rows) AS cramers_v
FROM expected
GROUP BY feature
