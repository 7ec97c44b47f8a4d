-- The research features with a row per cell.
-- needs: feature_build
SELECT zip, month, feature, amount
FROM feature_build UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (zip, month))))
