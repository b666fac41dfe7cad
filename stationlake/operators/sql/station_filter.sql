SELECT * FROM readings
WHERE station = (SELECT station FROM stations WHERE contains(lower(station), 'quelmor'))
