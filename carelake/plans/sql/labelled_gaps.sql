SELECT * FROM gap_outcomes WHERE gap_closed_30d IN (0, 1) AND days_since_gap_obs >= 30
