-- The fifteen ZIPs at either end of the net direction.
-- needs: zip_snapshot
SELECT
    side,
    row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'heating', -1, 1) * round(net_direction, 9), zip
    )::INT AS position,
    zip, state, cluster_name, net_direction, prob_up, prob_down
FROM (SELECT *, unnest(['heating', 'cooling']) AS side FROM zip_snapshot)
WHERE net_direction IS NOT NULL
QUALIFY position <= 15
