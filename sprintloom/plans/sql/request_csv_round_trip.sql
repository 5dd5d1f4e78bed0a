SELECT bbid, nullif(featureexplanation, '') AS featureexplanation, nullif(businesspurpose, '') AS businesspurpose,
    nullif(altsolutions, '') AS altsolutions, followup
FROM feature_requests
