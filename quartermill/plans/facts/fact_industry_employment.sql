SELECT territory_id, release_id, category AS sector, province, date, number AS employed
FROM (${readings})
WHERE sheet = 'Table3.2'
