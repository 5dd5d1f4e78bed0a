SELECT bbid, pkid, engagement_id, submitted_at, opened_at, closed_at
FROM feature_requests
JOIN sprints USING (engagement_id)
WHERE submitted_at BETWEEN opened_at AND closed_at
