SELECT * FROM crimes WHERE ${parts/located}
