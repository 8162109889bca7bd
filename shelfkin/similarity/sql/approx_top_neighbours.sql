-- uses: whole_year_neighbours
SELECT *
FROM whole_year_neighbours
WHERE rank_no <= 5 AND jaccard_distance <= 0.8 + 1e-12
