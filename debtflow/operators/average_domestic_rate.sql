-- Mean filled rate over the first eleven projection years, domestic FX instruments.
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
)
SELECT * FROM avg_rate
