SELECT * FROM traffic_rows WHERE counted_at IS NOT NULL AND vehicles IS NOT NULL
