-- Original labels, and validated outcomes where there is none.
-- needs: modeling_set, forecast_validation
SELECT zip, month, transition_next_12m, transition_direction, 'original' AS vintage
FROM modeling_set
UNION ALL
SELECT zip, month, actual_transition, actual_direction, 'validated'
FROM forecast_validation ANTI JOIN modeling_set USING (zip, month)
WHERE actual_transition IS NOT NULL
