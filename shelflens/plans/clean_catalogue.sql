SELECT * EXCLUDE (file_name) FROM delivered_catalogue
