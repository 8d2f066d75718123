-- Schedule of 100 borrowed by age, with the remaining PV from a self-join over later ages.
WITH filled AS (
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
ages AS (
    SELECT g.*, CASE WHEN g.profile IS NULL
                     THEN CASE WHEN g.age BETWEEN g.grace + 1 AND g.maturity
                               THEN 100.0 / (g.maturity - g.grace) ELSE 0 END
                     ELSE coalesce(p.pct, 0) END AS amortization
    FROM (SELECT *, unnest(range(0, last_year - projection_year + 1)) AS age FROM fx_terms) g
    LEFT JOIN repayment_profiles p ON p.profile = g.profile AND p.age = g.age
),
stocked AS (
    SELECT *, 100 - sum(amortization) OVER (PARTITION BY entity, scenario, instrument ORDER BY age) AS stock
    FROM ages
),
serviced AS (
    SELECT *, amortization + interest AS debt_service FROM (
        SELECT *, CASE WHEN age = 0 THEN 0 ELSE
                   lag(stock) OVER (PARTITION BY entity, scenario, instrument ORDER BY age) * r / 100 END AS interest
        FROM stocked
    )
)
SELECT a.entity, a.scenario, a.instrument, a.age, a.amortization, a.stock, a.interest, a.debt_service,
       CASE WHEN a.age = a.last_year - a.projection_year THEN 0 ELSE
           (SELECT sum(b.debt_service / pow(1 + a.discount_rate / 100, b.age - a.age)) FROM serviced b
             WHERE b.entity = a.entity AND b.scenario = a.scenario AND b.instrument = a.instrument
               AND b.age > a.age) END AS pv
FROM serviced a
