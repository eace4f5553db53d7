SELECT * FROM suggested_repairs
