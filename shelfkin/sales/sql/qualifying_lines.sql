SELECT *, if(unitqty = 0, 1, unitqty) AS counted_units
FROM pos_detail
WHERE trantypeind = 'S'
    AND trandt >= DATE '2017-01-01'
    AND wknbr > 201700
    AND chain_ind = 'S'
    AND fmtsbtyp IN ('A', 'B', 'C', 'D', 'M')
    AND dvsnnbr NOT IN (0, 79)
