-- The ZIP-level feed lines of the study area.
-- needs: typed_tracker_lines, zip_universe_load
SELECT * FROM typed_tracker_lines
WHERE region_type ILIKE '%zip%' AND zip IN (SELECT zip FROM zip_universe_load)
