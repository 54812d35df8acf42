SELECT column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {{cohort_csv_read}})
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
