SELECT * FROM fields
