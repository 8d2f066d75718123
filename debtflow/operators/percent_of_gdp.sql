-- Trade, transfer and FDI flows as percent of GDP, without zero-filling.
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
p AS (
    SELECT sp.entity, sp.scenario, sp.year,
           max(value) FILTER (WHERE variable = 'BX') AS bx,
           max(value) FILTER (WHERE variable = 'BM') AS bm,
           max(value) FILTER (WHERE variable = 'BIT') AS bit,
           max(value) FILTER (WHERE variable = 'BITG') AS bitg,
           max(value) FILTER (WHERE variable = 'BFD') AS bfd,
           max(value) FILTER (WHERE variable = 'NGDPD') AS gdp
    FROM (SELECT entity, scenario, unnest(range(first_year, last_year + 1)) AS year FROM scenarios) sp
    LEFT JOIN cur USING (entity, scenario, year)
    GROUP BY sp.entity, sp.scenario, sp.year
)
SELECT entity, scenario, year,
       100 * bx / nullif(gdp, 0) AS BX_per_GDP,
       100 * bm / nullif(gdp, 0) AS BM_per_GDP,
       100 * (bm - bx) / nullif(gdp, 0) AS Trade_Deficit_per_GDP,
       100 * (-bit) / nullif(gdp, 0) AS NCT_per_GDP,
       100 * (-bitg) / nullif(gdp, 0) AS NCTG_per_GDP,
       100 * (-bfd) / nullif(gdp, 0) AS NFDI_per_GDP
FROM p
