-- include: star
SELECT * FROM fct
