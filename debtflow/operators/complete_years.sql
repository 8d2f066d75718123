-- Dense horizon years with counts of delivered and blank curated series.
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
),
spine AS (
    SELECT entity, scenario, projection_year, unnest(range(first_year, last_year + 1)) AS year FROM scenarios
)
SELECT sp.entity, sp.scenario, sp.year,
       CASE WHEN sp.year < sp.projection_year THEN 'history' ELSE 'projection' END AS period,
       count(cur.value)::BIGINT AS n_series,
       (count(cur.variable) - count(cur.value))::BIGINT AS n_null
FROM spine sp
LEFT JOIN cur ON cur.entity = sp.entity AND cur.scenario = sp.scenario AND cur.year = sp.year
GROUP BY sp.entity, sp.scenario, sp.year, sp.projection_year
