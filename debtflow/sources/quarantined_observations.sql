-- Rejected observation lines, one per obs_id, with the first reason that applies.
WITH lines AS (
    SELECT DISTINCT obs_id, entity, scenario, variable, year,
           regexp_replace(variable, '^\s+|\s+$', '', 'g') AS code
    FROM observations
),
judged AS (
    SELECT l.obs_id,
           CASE
               WHEN c.variable IS NULL THEN 'unknown_variable'
               WHEN s.entity IS NULL THEN 'unregistered_scenario'
               WHEN l.year < s.first_year OR l.year > s.last_year THEN 'outside_horizon'
           END AS reason,
           l.entity, l.scenario, l.variable, l.year
    FROM lines l
    LEFT JOIN series_catalog c ON c.variable = l.code
    LEFT JOIN scenarios s ON s.entity = l.entity AND s.scenario = l.scenario
)
SELECT obs_id, reason, entity, scenario, variable, year
FROM judged
WHERE reason IS NOT NULL
