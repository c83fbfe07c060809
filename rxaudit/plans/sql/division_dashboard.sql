SELECT * FROM dashboard
