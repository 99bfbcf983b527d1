SELECT keyword, week_date, interest, year_no, week_in_year FROM weekly_means
