WITH sites AS (
    SELECT location, radians(latitude) AS north, radians(longitude) AS east FROM locations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT a.location, b.location AS neighbour,
           2 * 6371 * asin(least(1, sqrt(pow(sin((b.north - a.north) / 2), 2)
               + cos(a.north) * cos(b.north) * pow(sin((b.east - a.east) / 2), 2)))) AS distance_km
    FROM sites AS a JOIN sites AS b
      ON b.north BETWEEN a.north - 0.01 AND a.north + 0.01 AND a.location <> b.location
)
SELECT *, (row_number() OVER (PARTITION BY location ORDER BY round(distance_km * 1000), neighbour)
          )::INT AS nearness
FROM pairs
WHERE distance_km <= 50
