SELECT * FROM clean_rx
