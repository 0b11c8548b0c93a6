SELECT DISTINCT * FROM units
