SELECT * FROM yearly_quarter_mart
