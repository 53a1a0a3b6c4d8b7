-- Each app with each genre of its complete listings.
SELECT DISTINCT app, unnest(string_split(genres, ';')) AS genre FROM listings
