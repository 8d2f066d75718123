-- Equal-principal amortization: each past disbursement repaid in equal parts over
-- the ages after grace, summed by a range join over disbursement years.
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
filled AS (
    SELECT sp.entity, sp.scenario, d.instrument, d.currency, sp.year, sp.projection_year,
           (SELECT arg_max(r.rate, r.year) FROM rate_curves r
             WHERE r.instrument = d.rate_curve AND r.year BETWEEN sp.projection_year AND sp.year
               AND r.rate IS NOT NULL AND NOT isnan(r.rate)) AS rate
    FROM (SELECT entity, scenario, projection_year, unnest(range(projection_year, last_year + 1)) AS year
          FROM scenarios) sp
    CROSS JOIN (SELECT instrument, rate_curve, currency FROM instruments WHERE market = 'domestic') d
),
avg_rate AS (
    SELECT entity, scenario, instrument, avg(rate) AS rate
    FROM filled WHERE currency = 'fc' AND year <= projection_year + 10
    GROUP BY entity, scenario, instrument
),
fx_terms AS (
    SELECT s.entity, s.scenario, s.projection_year, s.last_year, s.discount_rate,
           i.instrument, i.disbursement_series, i.grace, i.maturity, i.profile,
           CASE WHEN i.market = 'external' THEN i.rate ELSE a.rate END AS r
    FROM scenarios s
    CROSS JOIN instruments i
    LEFT JOIN avg_rate a ON a.entity = s.entity AND a.scenario = s.scenario AND a.instrument = i.instrument
    WHERE i.market = 'external' OR i.currency = 'fc'
),
flows AS (
    SELECT f.entity, f.scenario, f.instrument, f.grace, f.maturity, f.r, f.projection_year, f.discount_rate,
           y.year, coalesce(c.value, 0) AS d
    FROM fx_terms f
    CROSS JOIN LATERAL (SELECT unnest(range(f.projection_year, f.last_year + 1)) AS year) y
    LEFT JOIN cur c ON c.entity = f.entity AND c.scenario = f.scenario
         AND c.variable = f.disbursement_series AND c.year = y.year
),
amort AS (
    SELECT a.entity, a.scenario, a.instrument, a.year,
           coalesce(sum(b.d), 0) / (a.maturity - a.grace) AS amortization
    FROM flows a
    LEFT JOIN flows b ON b.entity = a.entity AND b.scenario = a.scenario AND b.instrument = a.instrument
         AND b.year BETWEEN a.year - a.maturity AND a.year - a.grace - 1
    GROUP BY a.entity, a.scenario, a.instrument, a.year, a.maturity, a.grace
)
SELECT f.entity, f.scenario, f.instrument, f.year, f.d AS disbursement, a.amortization
FROM flows f JOIN amort a USING (entity, scenario, instrument, year)
