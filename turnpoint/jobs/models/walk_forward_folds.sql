-- The labelled rows in each fold that uses them.
-- needs: modeling_set
SELECT
    test_year, zip, month, if(year(month) = test_year, 'test', 'train') AS role,
    transition_next_12m, transition_direction
FROM (SELECT *, unnest([2020, 2021, 2022, 2023]) AS test_year FROM modeling_set)
WHERE month >= DATE '2019-06-01' AND year(month) <= test_year
