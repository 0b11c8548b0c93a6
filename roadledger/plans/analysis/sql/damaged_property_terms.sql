SELECT lower(word) AS term, count(*) AS occurrences, count(DISTINCT crash_id) AS crashes
FROM (
    SELECT crash_id, unnest(regexp_extract_all(damaged_property, '\p{L}+')) AS word
    FROM (SELECT DISTINCT * FROM damages)
)
GROUP BY term
