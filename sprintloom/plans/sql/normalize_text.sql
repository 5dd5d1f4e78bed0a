-- uses: labeled_corpus
WITH spelled AS (SELECT bbid, replace(replace(lower(doc_text), '&', ' and '), '£', '$ ') AS text FROM labeled_corpus),
spaced AS (SELECT bbid, regexp_replace(text, ' {2,}', ' ', 'g') AS text FROM spelled),
undotted AS (SELECT bbid, regexp_replace(text, '\.{2,}', ' ', 'g') AS text FROM spaced)
SELECT bbid, regexp_replace(text, '[^a-z0-9_''$\x09-\x0D\x1C-\x20]', '', 'g') AS normalized_text
FROM undotted
