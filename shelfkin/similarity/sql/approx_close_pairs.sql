-- uses: whole_year_neighbours
SELECT member_id AS entity_a, neighbour_id AS entity_b, jaccard_distance
FROM whole_year_neighbours
WHERE member_id < neighbour_id AND jaccard_distance <= 0.5
