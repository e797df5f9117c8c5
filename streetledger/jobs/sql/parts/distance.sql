-- Metres from the centre p to the point c.
2 * 6371008.8::DOUBLE * asin(sqrt(least(1,
    pow(sin(radians(c.latitude - p.latitude) / 2), 2)
    + cos(radians(p.latitude)) * cos(radians(c.latitude))
      * pow(sin(radians(c.longitude - p.longitude) / 2), 2))))
