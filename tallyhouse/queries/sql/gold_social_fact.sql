WITH days AS {silver_social_days},
paired AS (
    SELECT f.metric_date AS dates, f.follows AS facebook_follows,
           f.interactions AS facebook_interactions, f.link_clicks AS facebook_link_clicks,
           f.reach AS facebook_reach, f.visits AS facebook_visits,
           i.interactions AS instagram_interactions, i.follows AS instagram_follows,
           i.link_clicks AS instagram_link_clicks, i.reach AS instagram_reach,
           i.visits AS instagram_visits, f.follows::BIGINT + i.follows AS total_follows,
           f.interactions::BIGINT + i.interactions AS total_interactions,
           f.link_clicks::BIGINT + i.link_clicks AS total_link_clicks,
           f.reach::BIGINT + i.reach AS total_reach, f.visits::BIGINT + i.visits AS total_visits
    FROM days AS f LEFT JOIN days AS i ON i.channel = 'instagram' AND i.metric_date = f.metric_date
    WHERE f.channel = 'facebook'
    ORDER BY ALL NULLS FIRST
)
SELECT row_number() OVER () AS unique_id, * FROM paired
