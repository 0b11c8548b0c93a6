WITH wordings AS (
    SELECT
        translate(
            trim(regexp_replace(charge, ' +', ' ', 'g'), ' '),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS wording,
        count(*) AS wording_rows,
        count(*) * 500 >= (SELECT count(charge) FROM charges) AS is_common
    FROM charges
    WHERE charge IS NOT NULL
    GROUP BY wording
),
-- levenshtein counts bytes here, so the non-ASCII characters of a pair are first swapped for control characters.
candidates AS (
    SELECT
        rare.wording,
        rare.wording_rows,
        common.wording AS corrected,
        common.wording_rows AS common_rows,
        array_to_string(list_distinct(regexp_extract_all(rare.wording || common.wording, '[^\x00-\x7f]')), '') AS wide,
        array_to_string([chr(code::INTEGER) FOR code IN range(14, 32)], '') AS narrow,
        levenshtein(translate(rare.wording, wide, narrow), translate(common.wording, wide, narrow))::INTEGER AS edits
    FROM wordings AS rare
    JOIN wordings AS common ON abs(length(rare.wording) - length(common.wording)) <= 2
    WHERE common.is_common AND NOT rare.is_common
)
SELECT
    wording,
    wording_rows,
    corrected,
    edits,
    contains(corrected, 'SPEED') AND NOT contains(wording, 'SPEED') AS missed_speeding
FROM candidates
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY wording ORDER BY edits, common_rows DESC, corrected) = 1
