-- uses: inventory_week_product
SELECT *
FROM inventory_week_product
WHERE (wk_nbr BETWEEN 201701 AND 201799 AND on_hand_inv_units > 0) OR sold_qty > 0 OR ttl_receipt_units > 1
