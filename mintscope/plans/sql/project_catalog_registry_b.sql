SELECT project_id, project_name, artist_name FROM ({{replayed_catalog}}) c WHERE platform = 'Registry B'
