-- uses: prepare_text
WITH pieces AS (
    SELECT bbid, list_transform(
        regexp_extract_all(text_processed, '\$|[^ $]+'),
        lambda piece: regexp_extract(
            piece,
            '^(''*)(?:(.+?)(''s|n''t|''ll|''re|''ve|''d|''m)?)?(''*)$',
            ['opening', 'core', 'ending', 'closing']
        )
    ) AS parts
    FROM prepare_text
)
SELECT bbid, list_filter(
    flatten([string_split(p.opening, '') || [p.core, p.ending] || string_split(p.closing, '') FOR p IN parts]),
    lambda token: token <> ''
) AS tokens
FROM pieces
