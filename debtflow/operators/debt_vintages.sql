-- Each year's delivered local-currency issue with the filled curve rate of that year.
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
fxr AS (
    SELECT entity, scenario, year,
           max(v) FILTER (WHERE variable = 'ENDE') AS ende,
           max(v) FILTER (WHERE variable = 'ENDA') AS enda
    FROM extended GROUP BY entity, scenario, year
),
filled AS (
    SELECT sp.entity, sp.scenario, d.instrument, d.currency, sp.year, sp.projection_year,
           (SELECT arg_max(r.rate, r.year) FROM rate_curves r
             WHERE r.instrument = d.rate_curve AND r.year BETWEEN sp.projection_year AND sp.year
               AND r.rate IS NOT NULL AND NOT isnan(r.rate)) AS rate
    FROM (SELECT entity, scenario, projection_year, unnest(range(projection_year, last_year + 1)) AS year
          FROM scenarios) sp
    CROSS JOIN (SELECT instrument, rate_curve, currency FROM instruments WHERE market = 'domestic') d
),
flows AS (
    SELECT s.entity, s.scenario, s.projection_year, s.last_year, s.discount_rate,
           i.instrument, i.grace, i.maturity, y.year, c.value AS disbursement
    FROM scenarios s
    CROSS JOIN instruments i
    CROSS JOIN LATERAL (SELECT unnest(range(s.projection_year, s.last_year + 1)) AS year) y
    LEFT JOIN cur c ON c.entity = s.entity AND c.scenario = s.scenario
         AND c.variable = i.disbursement_series AND c.year = y.year
    WHERE i.market = 'domestic' AND i.currency = 'lc'
),
vintages AS (
    SELECT f.*, f.year AS issue_year, f.disbursement AS amount, r.rate
    FROM flows f
    LEFT JOIN filled r ON r.entity = f.entity AND r.scenario = f.scenario
         AND r.instrument = f.instrument AND r.year = f.year
    WHERE f.disbursement IS NOT NULL
)
SELECT entity, scenario, instrument, issue_year, amount, rate, grace, maturity FROM vintages
