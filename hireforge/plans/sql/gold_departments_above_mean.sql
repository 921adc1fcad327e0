SELECT * FROM above_mean_mart
