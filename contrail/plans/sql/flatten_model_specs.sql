-- include: star
SELECT * FROM specs
