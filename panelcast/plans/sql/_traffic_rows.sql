SELECT DISTINCT reading_id, site_id, counted_at, received_at, if(isfinite(vehicles), vehicles, NULL) AS vehicles
FROM traffic_counts
