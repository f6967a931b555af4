WITH curves AS (
    SELECT row_no, dayofyear(event_time)::INT AS day_of_year,
        list_transform(
            list_transform(range(12), lambda i: abs((dayofyear(event_time) - 1) / 364 - i / 12)),
            lambda a: exp(-pow(12 * least(a, 1 - a), 2))) AS basis
    FROM labelled_events
)
SELECT row_no, day_of_year,
    basis[1] AS basis_jan, basis[2] AS basis_feb, basis[3] AS basis_mar, basis[4] AS basis_apr,
    basis[5] AS basis_may, basis[6] AS basis_jun, basis[7] AS basis_jul, basis[8] AS basis_aug,
    basis[9] AS basis_sep, basis[10] AS basis_oct, basis[11] AS basis_nov, basis[12] AS basis_dec
FROM curves
