SELECT * FROM return_pairs WHERE windows >= 5
