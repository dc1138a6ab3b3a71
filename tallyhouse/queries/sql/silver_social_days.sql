SELECT 'facebook' AS channel, facebook_date AS metric_date, facebook_follows AS follows,
       facebook_interactions AS interactions, facebook_link_clicks AS link_clicks,
       facebook_reach AS reach, facebook_visits AS visits
FROM facebook_data
UNION ALL
SELECT 'instagram', instagram_date, coalesce(instagram_follows, 0), instagram_interaction,
       instagram_link_clicks, instagram_reach, instagram_visits
FROM instagram_data
