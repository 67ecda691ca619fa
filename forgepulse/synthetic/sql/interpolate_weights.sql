WITH neighbours AS (
    SELECT y, (SELECT max(year) FROM language_weights WHERE year <= y) AS earlier,
           (SELECT min(year) FROM language_weights WHERE year >= y) AS later
    FROM generate_series(2015, 2026) AS years(y)
), ends AS (
    SELECT y, a, b, language, coalesce(max(weight) FILTER (year = a), 0) AS wa,
           coalesce(max(weight) FILTER (year = b), 0) AS wb
    FROM (SELECT y, coalesce(earlier, later) AS a, coalesce(later, earlier) AS b FROM neighbours)
    JOIN language_weights ON year IN (a, b)
    GROUP BY y, a, b, language
)
SELECT y::INT AS year, language,
       CASE WHEN a = b THEN wa ELSE wa + (y - a) / (b - a) * (wb - wa) END AS weight
FROM ends
