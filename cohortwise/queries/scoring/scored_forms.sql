WITH unscored AS (SELECT * FROM screenings)
SELECT * FROM {{points}}
