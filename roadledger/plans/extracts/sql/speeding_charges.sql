SELECT * FROM charges WHERE contains(charge, 'SPEED')
