SELECT country, count(*) AS players,
       coalesce(nullif(country, ''), 'Unknown') AS mart_country,
       coalesce(country, '') = '' AS is_missing,
       coalesce(country, '') <> '' AND country <> regexp_replace(country, '^\s+|\s+$', '', 'g') AS has_padding,
       coalesce(country, '') <> '' AND country <> upper(country) AS not_upper_case
FROM devices
GROUP BY country
