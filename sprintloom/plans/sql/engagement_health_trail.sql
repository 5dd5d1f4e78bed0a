SELECT pkid, engagement_id, health, health_trail
FROM sprints
LEFT JOIN (
    SELECT engagement_id, coalesce(string_agg(health, '' ORDER BY opened_at NULLS LAST, pkid), '') AS health_trail
    FROM sprints
    GROUP BY ALL
) USING (engagement_id)
