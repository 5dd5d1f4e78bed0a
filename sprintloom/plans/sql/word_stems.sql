-- uses: word_uses
-- The English Snowball (Porter2) algorithm, one step per table. r1 and r2 count the letters before each region.
WITH marked AS (
    SELECT word, substr(list_reduce(
        string_split(regexp_replace(word, '^''', ''), ''),
        lambda done, letter: done || if(letter = 'y' AND regexp_matches(done, '[#aeiouy]$'), 'Y', letter),
        '#'
    ), 2) AS w
    FROM (SELECT DISTINCT word FROM word_uses)
),
regions AS MATERIALIZED (
    SELECT *,
        coalesce(nullif(len(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy])')), 0), len(w)) AS r1,
        coalesce(nullif(len(regexp_extract(w[r1 + 1:], '^.*?[aeiouy][^aeiouy]')), 0) + r1, len(w)) AS r2
    FROM marked
),
step_0 AS MATERIALIZED (SELECT * REPLACE (regexp_replace(w, '(''s''|''s|'')$', '') AS w) FROM regions),
step_1a AS MATERIALIZED (
    SELECT * REPLACE (CASE
        WHEN w LIKE '%sses' THEN left(w, -2)
        WHEN regexp_matches(w, '..ie[ds]$') THEN left(w, -2)
        WHEN regexp_matches(w, 'ie[ds]$') THEN left(w, -1)
        WHEN regexp_matches(w, '[aeiouy].*[^us]s$') THEN left(w, -1)
        ELSE w
    END AS w)
    FROM step_0
),
step_1b AS MATERIALIZED (
    SELECT word, r1, r2, w AS singular, CASE
        WHEN regexp_matches(w, 'eed(ly)?$') THEN if(len(base) > r1, base || 'e', w)
        WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN regexp_matches(base, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left(base, -1)
        WHEN len(base) <= r1 AND regexp_matches(base, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$')
            THEN base || 'e'
        ELSE base
    END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|edly|ing|ingly)$', '') AS base FROM step_1a)
),
step_1c AS MATERIALIZED (SELECT * REPLACE (regexp_replace(w, '(.[^aeiouy])[yY]$', '\1i') AS w) FROM step_1b),
rules AS (
    SELECT step, unnest(string_split(suffixes, ' ')) AS suffix, replacement, region, preceded_by
    FROM (VALUES
        (2, 'tional', 'tion', 1, '.'), (2, 'enci', 'ence', 1, '.'), (2, 'anci', 'ance', 1, '.'),
        (2, 'abli', 'able', 1, '.'), (2, 'entli', 'ent', 1, '.'), (2, 'izer ization', 'ize', 1, '.'),
        (2, 'ational ation ator', 'ate', 1, '.'), (2, 'alism aliti alli', 'al', 1, '.'),
        (2, 'fulness fulli', 'ful', 1, '.'), (2, 'ousli ousness', 'ous', 1, '.'), (2, 'iveness iviti', 'ive', 1, '.'),
        (2, 'biliti bli', 'ble', 1, '.'), (2, 'ogi', 'og', 1, 'l'), (2, 'lessli', 'less', 1, '.'),
        (2, 'li', '', 1, '[cdeghkmnrt]'),
        (3, 'tional', 'tion', 1, '.'), (3, 'ational', 'ate', 1, '.'), (3, 'alize', 'al', 1, '.'),
        (3, 'icate iciti ical', 'ic', 1, '.'), (3, 'ful ness', '', 1, '.'), (3, 'ative', '', 2, '.'),
        (4, 'al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize', '', 2, '.'),
        (4, 'ion', '', 2, '[st]')
    ) AS listed (step, suffixes, replacement, region, preceded_by)
),
step_2 AS MATERIALIZED (
    SELECT word, r1, r2, singular, CASE
        WHEN len(w) - len(suffix) >= [r1, r2][region] AND regexp_matches(w, preceded_by || suffix || '$')
        THEN left(w, -len(suffix)) || replacement ELSE w
    END AS w
    FROM step_1c LEFT JOIN rules ON step = 2 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY len(suffix) DESC) = 1
),
step_3 AS MATERIALIZED (
    SELECT word, r1, r2, singular, CASE
        WHEN len(w) - len(suffix) >= [r1, r2][region] AND regexp_matches(w, preceded_by || suffix || '$')
        THEN left(w, -len(suffix)) || replacement ELSE w
    END AS w
    FROM step_2 LEFT JOIN rules ON step = 3 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY len(suffix) DESC) = 1
),
step_4 AS MATERIALIZED (
    SELECT word, r1, r2, singular, CASE
        WHEN len(w) - len(suffix) >= [r1, r2][region] AND regexp_matches(w, preceded_by || suffix || '$')
        THEN left(w, -len(suffix)) || replacement ELSE w
    END AS w
    FROM step_3 LEFT JOIN rules ON step = 4 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY len(suffix) DESC) = 1
),
exceptions AS (
    SELECT unnest(string_split('skis skies dying lying tying idly gently ugly early only singly', ' ')) AS word,
        unnest(string_split('ski sky die lie tie idl gentl ugli earli onli singl', ' ')) AS fixed_stem
)
SELECT word, CASE
    WHEN fixed_stem IS NOT NULL THEN fixed_stem
    WHEN len(word) <= 2 OR word IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN word
    WHEN singular IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed', 'succeed') THEN singular
    WHEN regexp_matches(w, '(e|ll)$') AND len(w) > r2 THEN lower(left(w, -1))
    WHEN w LIKE '%e' AND len(w) > r1 AND NOT regexp_matches(w, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])e$')
        THEN lower(left(w, -1))
    ELSE lower(w)
END AS stem
FROM step_4
LEFT JOIN exceptions USING (word)
