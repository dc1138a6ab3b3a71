FROM {silver_social_days} WHERE list_count([follows, interactions, link_clicks, reach, visits]) < 5
