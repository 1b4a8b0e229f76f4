SELECT * FROM crossings
