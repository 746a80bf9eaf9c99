SELECT * FROM location_dimension
