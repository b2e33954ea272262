SELECT * FROM yearly_population
