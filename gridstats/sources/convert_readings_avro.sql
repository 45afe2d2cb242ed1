-- A converted copy holds exactly the rows of the readings.
SELECT * FROM grid_readings
