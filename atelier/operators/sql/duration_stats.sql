SELECT avg(duration_hours) AS mean_hours, min(duration_hours) AS min_hours, max(duration_hours) AS max_hours, stddev_samp(duration_hours) AS stddev_hours FROM interventions
