-- Fill rate and distinct values of each prepared column.
-- needs: tracker_prepare
WITH profiles AS (
    SELECT {
        data_type: CASE typeof(any_value(COLUMNS(*)))
            WHEN 'VARCHAR' THEN 'string'
            ELSE lower(split_part(typeof(any_value(COLUMNS(*))), ' ', 1)) END,
        non_null: count(COLUMNS(*)),
        non_null_share: count(COLUMNS(*)) / greatest(count(*), 1),
        n_distinct: count(DISTINCT COLUMNS(*))
    }
    FROM tracker_prepare
)
SELECT column_name, unnest(profile) FROM profiles UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
