-- New external borrowing: FX ledgers and their PV summed over the external creditor groups.
WITH RECURSIVE cur AS (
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
unit AS (
    SELECT entity, scenario, instrument,
           sum(CASE WHEN age >= 1 THEN s / pow(1 + discount_rate / 100, age) ELSE 0 END) AS u
    FROM (
        SELECT *, a + CASE WHEN age = 0 THEN 0 ELSE
                   lag(n) OVER (PARTITION BY entity, scenario, instrument ORDER BY age) * r / 100 END AS s
        FROM (
            SELECT *, 100 - sum(a) OVER (PARTITION BY entity, scenario, instrument ORDER BY age) AS n
            FROM (
                SELECT g.*, CASE WHEN g.profile IS NULL
                                 THEN CASE WHEN g.age BETWEEN g.grace + 1 AND g.maturity
                                           THEN 100.0 / (g.maturity - g.grace) ELSE 0 END
                                 ELSE coalesce(p.pct, 0) END AS a
                FROM (SELECT *, unnest(range(0, last_year - projection_year + 1)) AS age FROM fx_terms) g
                LEFT JOIN repayment_profiles p ON p.profile = g.profile AND p.age = g.age
            )
        )
    )
    GROUP BY entity, scenario, instrument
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
),
stocked AS (
    SELECT f.*, m.amortization,
           round(greatest(sum(f.d - m.amortization) OVER w, 0), 6) AS stock
    FROM flows f JOIN amort m USING (entity, scenario, instrument, year)
    WINDOW w AS (PARTITION BY f.entity, f.scenario, f.instrument ORDER BY f.year)
),
ledger AS (
    SELECT *, amortization + interest AS debt_service FROM (
        SELECT *, CASE WHEN year = projection_year THEN 0 ELSE
                   lag(stock) OVER (PARTITION BY entity, scenario, instrument ORDER BY year) * r / 100 END AS interest
        FROM stocked
    )
),
steps AS (
    SELECT l.entity, l.scenario, l.instrument, l.year, l.projection_year, l.discount_rate,
           greatest(0 - l.debt_service, 0) + l.d * u.u / 100 AS v
    FROM ledger l JOIN unit u USING (entity, scenario, instrument)
    WHERE l.year = l.projection_year
    UNION ALL
    SELECT l.entity, l.scenario, l.instrument, l.year, l.projection_year, l.discount_rate,
           greatest((1 + l.discount_rate / 100) * s.v - l.debt_service, 0) + l.d * u.u / 100
    FROM steps s
    JOIN ledger l ON l.entity = s.entity AND l.scenario = s.scenario AND l.instrument = s.instrument
         AND l.year = s.year + 1
    JOIN unit u ON u.entity = l.entity AND u.scenario = l.scenario AND u.instrument = l.instrument
)
SELECT l.entity, l.scenario, l.year,
       sum(l.d) AS disbursement, sum(coalesce(l.interest, 0)) AS interest,
       sum(l.amortization) AS amortization, sum(round(greatest(s.v, 0), 6)) AS pv,
       sum(l.stock) AS stock
FROM ledger l
JOIN steps s USING (entity, scenario, instrument, year)
JOIN instruments i ON i.instrument = l.instrument
WHERE i.creditor_group IN ('NEW_MULTI', 'NEW_OB', 'NEW_COM')
GROUP BY l.entity, l.scenario, l.year
