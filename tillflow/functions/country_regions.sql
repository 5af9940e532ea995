-- The sales region of each country that has one.
SELECT 'Asia' AS region, unnest(['India', 'Russia', 'China']) AS country
UNION ALL SELECT 'Europe', unnest(['Germany', 'France', 'England'])
UNION ALL SELECT 'North_America', unnest(['USA', 'Mexico', 'Canada'])
