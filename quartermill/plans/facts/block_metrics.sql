-- The last eight metrics of a labour status block, pivoted from its readings.
max(number) FILTER (metric = 'labour_force') AS labour_force,
max(number) FILTER (metric = 'employed') AS employed,
max(number) FILTER (metric = 'unemployed') AS unemployed,
max(number) FILTER (metric = 'outside_labour_force') AS outside_labour_force,
max(number) FILTER (metric = 'participation_rate') AS participation_rate,
max(number) FILTER (metric = 'absorption_rate') AS absorption_rate,
max(number) FILTER (metric = 'inactivity_rate') AS inactivity_rate,
max(number) FILTER (metric = 'unemployment_rate') AS unemployment_rate
