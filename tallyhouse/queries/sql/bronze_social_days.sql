SELECT replace(feed_name, '_data', '') AS channel, f[1]::DATE AS metric_date,
       f[if(channel = 'facebook', 2, 3)]::INT AS follows,
       f[if(channel = 'facebook', 3, 2)]::INT AS interactions,
       f[4]::INT AS link_clicks, f[5]::INT AS reach, f[6]::INT AS visits
FROM {_loaded_lines}
WHERE feed_name IN ('facebook_data', 'instagram_data')
