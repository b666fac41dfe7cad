SELECT reading_id, station, ts, pm10, pm25, no2, o3, so2, co, co2 FROM readings
