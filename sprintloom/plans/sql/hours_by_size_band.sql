SELECT band, above::DOUBLE AS above_hours, up_to::DOUBLE AS up_to_hours,
    count(person_hours) AS n_rows, coalesce(sum(person_hours), 0) AS total_hours
FROM (
    VALUES ('tiny', 0, 1), ('small', 1, 4), ('medium', 4, 16), ('large', 16, 40), ('over_a_week', 40, NULL)
) AS bands (band, above, up_to)
LEFT JOIN block_snapshots
    ON isfinite(person_hours) AND person_hours > above AND (up_to IS NULL OR person_hours <= up_to)
GROUP BY ALL
