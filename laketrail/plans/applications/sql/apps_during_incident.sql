SELECT incident_id, app_id, user_name, queue_name,
       greatest(opened_at, started_at) AS overlap_start,
       least(closed_at, finished_at) AS overlap_end
FROM incidents
JOIN app_runs ON coalesce(least(closed_at, finished_at), 'infinity') > greatest(opened_at, started_at)
