-- Each row of the relation "people", which the enclosing query defines, against each of the 20 bins.
SELECT *,
       (a + (bin - 1) * (b - a) / 20)::DOUBLE AS lo,
       (a + bin * (b - a) / 20)::DOUBLE AS hi,
       20 * (age - a) >= (bin - 1) * (b - a) AND (20 * (age - a) < bin * (b - a) OR bin = 20) AS is_inside
FROM (
    SELECT age, gender,
           youngest - 0.5 * (youngest = oldest)::INTEGER AS a,
           oldest + 0.5 * (youngest = oldest)::INTEGER AS b,
           unnest(range(1, 21))::INTEGER AS bin
    FROM (SELECT *, min(age) OVER () AS youngest, max(age) OVER () AS oldest FROM people WHERE age IS NOT NULL)
)
