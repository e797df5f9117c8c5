SELECT * FROM postcodes WHERE ${parts/located}
