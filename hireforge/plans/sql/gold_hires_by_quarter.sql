SELECT * FROM quarter_mart
