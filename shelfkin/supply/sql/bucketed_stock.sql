SELECT
    *,
    CASE ins_typ_cd
        WHEN 'I' THEN 'in transit'
        WHEN 'O' THEN 'on order'
        WHEN 'H' THEN CASE
            WHEN ins_sub_typ_cd IN ('D', 'N') THEN 'spoilt'
            WHEN ins_sub_typ_cd <> 'R' THEN 'on hand'
        END
    END AS bucket
FROM weekly_inventory
