SELECT * FROM unit_rates
