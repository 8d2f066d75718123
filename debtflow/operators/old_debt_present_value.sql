-- PV of each old creditor's scheduled service: every later flow discounted
-- back year by year, by a self-join over years; plus the total over creditors.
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
creditors AS (
    SELECT unnest(['IMF', 'IDA1', 'IDA2', 'MULTI1', 'MULTI2', 'MULTI3', 'OTH_MULTI1', 'OTH_MULTI2',
                   'OTH_MULTI3', 'PC1', 'PC2', 'PC3', 'PC4', 'PC5', 'NPC1', 'NPC2', 'NPC3', 'NPC4',
                   'NPC5', 'COM1', 'COM2', 'COM3', 'COM4', 'COM5']) AS creditor
),
spine AS (
    SELECT entity, scenario, projection_year, discount_rate,
           unnest(range(least(first_year, projection_year - 2), last_year + 1)) AS year
    FROM scenarios
),
flows AS (
    SELECT sp.*, c.creditor, coalesce(cur.value, 0) AS flow
    FROM spine sp
    CROSS JOIN creditors c
    LEFT JOIN cur ON cur.entity = sp.entity AND cur.scenario = sp.scenario
         AND cur.variable = 'OLD_' || c.creditor AND cur.year = sp.year
),
pv AS (
    SELECT a.entity, a.scenario, a.creditor, a.year,
           coalesce(sum(b.flow / pow(1 + a.discount_rate / 100, b.year - a.year)), 0) AS pv
    FROM flows a
    LEFT JOIN flows b ON b.entity = a.entity AND b.scenario = a.scenario
         AND b.creditor = a.creditor AND b.year > a.year
    WHERE a.year >= a.projection_year - 2
    GROUP BY a.entity, a.scenario, a.creditor, a.year
)
SELECT entity, scenario, creditor, year, pv FROM pv
UNION ALL
SELECT entity, scenario, 'OLD_EXT_PV' AS creditor, year, sum(pv) AS pv FROM pv GROUP BY entity, scenario, year
