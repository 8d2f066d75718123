-- Opening stock in P-1 less cumulative scheduled principal from P, per pair of series.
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
pairs AS (
    SELECT * FROM (VALUES ('D_dom_lc', 'DS_p_dom_lc'), ('D_dom_fc', 'DS_p_dom_fc'),
                          ('D_dom_nr_lc', 'DS_p_dom_nr_lc'), ('D_dom_nr_fc', 'DS_p_dom_nr_fc'),
                          ('PPG_X_MLT', 'OLD_TOTAL_P')) AS t(stock_series, payment_series)
),
spine AS (
    SELECT entity, scenario, projection_year, unnest(range(projection_year - 1, last_year + 1)) AS year
    FROM scenarios
)
SELECT sp.entity, sp.scenario, p.stock_series, sp.year, p.payment_series,
       (SELECT value FROM cur WHERE cur.entity = sp.entity AND cur.scenario = sp.scenario
          AND cur.variable = p.stock_series AND cur.year = sp.projection_year - 1)
       - coalesce((SELECT sum(coalesce(value, 0)) FROM cur WHERE cur.entity = sp.entity
          AND cur.scenario = sp.scenario AND cur.variable = p.payment_series
          AND cur.year BETWEEN sp.projection_year AND sp.year), 0) AS outstanding
FROM spine sp CROSS JOIN pairs p
