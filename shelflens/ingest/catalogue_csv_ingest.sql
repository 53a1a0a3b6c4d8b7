SELECT * FROM catalogue_records
