SELECT * FROM load_scd2
