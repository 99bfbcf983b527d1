SELECT series_id, month_date, row_index, observed,
       if(row_index < 84, 'train', 'test') AS by_leading, if(row_index < n - 15, 'train', 'test') AS by_trailing
FROM monthly_panel
