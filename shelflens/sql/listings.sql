-- The complete listings of the stored catalogue.
SELECT * FROM typed_listings WHERE source = 'stored' AND complete
