-- The distinct valid study ZIPs.
SELECT format('{:0>5}', trim(region_name, ' ')) AS zip, count(*) AS source_rows
FROM zip_universe
WHERE regexp_full_match(region_name, ' *[0-9]+ *')
GROUP BY ALL
