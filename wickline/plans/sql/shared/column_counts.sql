-- The rows and filled values of every column of the table `stored`.
FROM (
  SELECT {
    total: count(*),
    filled: count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                       THEN COLUMNS(*) END)
  } AS "\0"
  FROM stored
) UNPIVOT (counted FOR column_name IN (COLUMNS(*)))
