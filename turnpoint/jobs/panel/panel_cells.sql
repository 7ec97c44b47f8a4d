-- The panel with a row per cell.
-- needs: panel_build
SELECT zip, month, column_name, amount
FROM (SELECT * REPLACE (year::DOUBLE AS year) FROM panel_build)
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(* EXCLUDE (zip, month))))
