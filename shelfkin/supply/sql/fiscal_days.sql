SELECT acctg_dt AS day_nbr, acctg_yr * 100 + acctg_wk AS wk_nbr
FROM fiscal_calendar
