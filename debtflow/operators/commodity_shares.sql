-- Fuel and non-fuel trade as fractions of exports and imports.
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
series AS (
    SELECT sp.entity, sp.scenario, v.variable, sp.year, cur.value AS x
    FROM (SELECT entity, scenario, unnest(range(first_year, last_year + 1)) AS year FROM scenarios) sp
    CROSS JOIN (SELECT unnest(['ENDE', 'ENDA']) AS variable) v
    LEFT JOIN cur ON cur.entity = sp.entity AND cur.scenario = sp.scenario
         AND cur.variable = v.variable AND cur.year = sp.year
),
anchors AS (
    SELECT entity, scenario, variable, max(year) FILTER (WHERE x IS NOT NULL) AS anchor_year
    FROM series GROUP BY entity, scenario, variable
),
rates AS (
    SELECT a.entity, a.scenario, a.variable, a.year, a.x / b.x - 1 AS g,
           row_number() OVER (PARTITION BY a.entity, a.scenario, a.variable ORDER BY a.year DESC) AS back
    FROM series a
    JOIN series b ON b.entity = a.entity AND b.scenario = a.scenario AND b.variable = a.variable
         AND b.year = a.year - 1
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL AND b.x <> 0
),
trend AS (
    SELECT an.entity, an.scenario, an.variable, an.anchor_year, xa.x AS anchor_value,
           avg(r.g) AS growth, count(r.g)::INTEGER AS n_rates
    FROM anchors an
    LEFT JOIN series xa ON xa.entity = an.entity AND xa.scenario = an.scenario
         AND xa.variable = an.variable AND xa.year = an.anchor_year
    LEFT JOIN rates r ON r.entity = an.entity AND r.scenario = an.scenario
         AND r.variable = an.variable AND r.back <= 5
    GROUP BY an.entity, an.scenario, an.variable, an.anchor_year, xa.x
),
extended AS (
    SELECT s.entity, s.scenario, s.variable, s.year,
           CASE WHEN s.year > t.anchor_year THEN t.anchor_value * pow(1 + t.growth, s.year - t.anchor_year)
                ELSE s.x END AS v,
           coalesce(s.year > t.anchor_year AND t.growth IS NOT NULL, false) AS ext
    FROM series s JOIN trend t USING (entity, scenario, variable)
),
p AS (
    SELECT sp.entity, sp.scenario, sp.year, sp.residency_based,
           (SELECT max(v) FROM extended e WHERE e.entity = sp.entity AND e.scenario = sp.scenario
              AND e.year = sp.year AND e.variable = 'ENDE') AS "ENDE",
           (SELECT max(v) FROM extended e WHERE e.entity = sp.entity AND e.scenario = sp.scenario
              AND e.year = sp.year AND e.variable = 'ENDA') AS "ENDA",
           max(c.value) FILTER (WHERE c.variable = 'Com_fuel_ex') AS "Com_fuel_ex",
           max(c.value) FILTER (WHERE c.variable = 'Com_nfuel_ex') AS "Com_nfuel_ex",
           max(c.value) FILTER (WHERE c.variable = 'Com_fuel_im') AS "Com_fuel_im",
           max(c.value) FILTER (WHERE c.variable = 'Com_nfuel_im') AS "Com_nfuel_im",
           max(c.value) FILTER (WHERE c.variable = 'BX') AS "BX",
           max(c.value) FILTER (WHERE c.variable = 'BM') AS "BM"
    FROM (SELECT entity, scenario, residency_based, unnest(range(first_year, last_year + 1)) AS year FROM scenarios) sp
    LEFT JOIN cur c ON c.entity = sp.entity AND c.scenario = sp.scenario AND c.year = sp.year
    GROUP BY sp.entity, sp.scenario, sp.year, sp.residency_based
)
SELECT entity, scenario, year,
       "Com_fuel_ex" / nullif("BX", 0) AS comf_Share_ex_ex, "Com_nfuel_ex" / nullif("BX", 0) AS comnf_Share_ex_ex,
       "Com_fuel_im" / nullif("BM", 0) AS comf_Share_im_im, "Com_nfuel_im" / nullif("BM", 0) AS comnf_Share_im_im,
       "Com_fuel_im" / nullif("BX", 0) AS comf_Share_im_ex, "Com_nfuel_im" / nullif("BX", 0) AS comnf_Share_im_ex
FROM p
