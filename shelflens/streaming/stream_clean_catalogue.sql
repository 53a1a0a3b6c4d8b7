SELECT * FROM delivered_catalogue
