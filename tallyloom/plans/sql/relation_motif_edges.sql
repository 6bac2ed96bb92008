SELECT a.id AS a_id, a.age AS a_age, relation, b.id AS b_id, b.age AS b_age
FROM relations
JOIN people a ON a.id = src
JOIN people b ON b.id = dst
