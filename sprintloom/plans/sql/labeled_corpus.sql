SELECT bbid, CASE WHEN followup IN (0, 1) THEN followup END AS label,
    concat(
        'featureexplanation: ', featureexplanation, chr(10),
        'businesspurpose: ', businesspurpose, chr(10),
        'altsolutions: ', altsolutions
    ) AS doc_text
FROM feature_requests
WHERE coalesce(featureexplanation, businesspurpose, altsolutions) IS NOT NULL
