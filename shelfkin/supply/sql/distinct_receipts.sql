SELECT DISTINCT *
FROM daily_receipts
WHERE day_nbr BETWEEN DATE '2017-01-29' AND DATE '2018-01-27'
