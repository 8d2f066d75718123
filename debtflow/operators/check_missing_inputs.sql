-- Declared series with no curated row in any year, per registered scenario.
WITH cur AS (
    SELECT entity, scenario, variable, year, value FROM (
        SELECT o.entity, o.scenario, t.code AS variable, o.year,
               CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value,
               row_number() OVER (
                   PARTITION BY o.entity, o.scenario, t.code, o.year ORDER BY o.loaded_at DESC, o.obs_id DESC
               ) AS rn
        FROM observations o
        CROSS JOIN LATERAL (SELECT regexp_replace(o.variable, '^\s+|\s+$', '', 'g') AS code) t
        JOIN scenarios s ON s.entity = o.entity AND s.scenario = o.scenario
             AND o.year BETWEEN s.first_year AND s.last_year
        WHERE t.code IN (SELECT variable FROM series_catalog)
    ) WHERE rn = 1
)
SELECT s.entity, s.scenario, c.variable
FROM scenarios s CROSS JOIN series_catalog c
WHERE NOT EXISTS (
    SELECT 1 FROM cur WHERE cur.entity = s.entity AND cur.scenario = s.scenario AND cur.variable = c.variable
)
