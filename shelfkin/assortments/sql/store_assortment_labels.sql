-- uses: store_assortments, assortment_ids
SELECT store_assortments.* EXCLUDE (assortment_id), prefix || '_' || unique_id AS label
FROM store_assortments
NATURAL JOIN assortment_ids
