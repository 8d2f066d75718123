-- Curated values: the latest revision of each (entity, scenario, variable, year),
-- ties to the larger obs_id, over lines with a catalog code, a registered
-- scenario and a year inside the horizon.
WITH lines AS (
    SELECT o.obs_id, o.entity, o.scenario,
           regexp_replace(o.variable, '^\s+|\s+$', '', 'g') AS variable,
           o.year,
           CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value,
           o.loaded_at
    FROM observations o
),
kept AS (
    SELECT l.*
    FROM lines l
    JOIN series_catalog c ON c.variable = l.variable
    JOIN scenarios s ON s.entity = l.entity AND s.scenario = l.scenario
    WHERE l.year BETWEEN s.first_year AND s.last_year
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY entity, scenario, variable, year ORDER BY loaded_at DESC, obs_id DESC
    ) AS rn
    FROM kept
)
SELECT entity, scenario, variable, year, value, loaded_at, obs_id
FROM ranked
WHERE rn = 1
