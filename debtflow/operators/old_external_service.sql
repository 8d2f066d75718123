-- Old external service including locally issued debt held abroad, USD, on each basis.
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
           max(c.value) FILTER (WHERE c.variable = 'OLD_IMF') AS "OLD_IMF",
           max(c.value) FILTER (WHERE c.variable = 'DS_dom_nr_lc') AS "DS_dom_nr_lc",
           max(c.value) FILTER (WHERE c.variable = 'DS_p_dom_nr_lc') AS "DS_p_dom_nr_lc",
           max(c.value) FILTER (WHERE c.variable = 'DS_dom_nr_fc') AS "DS_dom_nr_fc",
           max(c.value) FILTER (WHERE c.variable = 'DS_p_dom_nr_fc') AS "DS_p_dom_nr_fc",
           max(c.value) FILTER (WHERE c.variable = 'DS_dom_fc') AS "DS_dom_fc",
           max(c.value) FILTER (WHERE c.variable = 'DS_p_dom_fc') AS "DS_p_dom_fc",
           max(c.value) FILTER (WHERE c.variable = 'OLD_IDA1') AS "OLD_IDA1",
           max(c.value) FILTER (WHERE c.variable = 'OLD_IDA2') AS "OLD_IDA2",
           max(c.value) FILTER (WHERE c.variable = 'OLD_MULTI1') AS "OLD_MULTI1",
           max(c.value) FILTER (WHERE c.variable = 'OLD_MULTI2') AS "OLD_MULTI2",
           max(c.value) FILTER (WHERE c.variable = 'OLD_MULTI3') AS "OLD_MULTI3",
           max(c.value) FILTER (WHERE c.variable = 'OLD_OTH_MULTI1') AS "OLD_OTH_MULTI1",
           max(c.value) FILTER (WHERE c.variable = 'OLD_OTH_MULTI2') AS "OLD_OTH_MULTI2",
           max(c.value) FILTER (WHERE c.variable = 'OLD_OTH_MULTI3') AS "OLD_OTH_MULTI3",
           max(c.value) FILTER (WHERE c.variable = 'OLD_PC1') AS "OLD_PC1",
           max(c.value) FILTER (WHERE c.variable = 'OLD_PC2') AS "OLD_PC2",
           max(c.value) FILTER (WHERE c.variable = 'OLD_PC3') AS "OLD_PC3",
           max(c.value) FILTER (WHERE c.variable = 'OLD_PC4') AS "OLD_PC4",
           max(c.value) FILTER (WHERE c.variable = 'OLD_PC5') AS "OLD_PC5",
           max(c.value) FILTER (WHERE c.variable = 'OLD_NPC1') AS "OLD_NPC1",
           max(c.value) FILTER (WHERE c.variable = 'OLD_NPC2') AS "OLD_NPC2",
           max(c.value) FILTER (WHERE c.variable = 'OLD_NPC3') AS "OLD_NPC3",
           max(c.value) FILTER (WHERE c.variable = 'OLD_NPC4') AS "OLD_NPC4",
           max(c.value) FILTER (WHERE c.variable = 'OLD_NPC5') AS "OLD_NPC5",
           max(c.value) FILTER (WHERE c.variable = 'OLD_COM1') AS "OLD_COM1",
           max(c.value) FILTER (WHERE c.variable = 'OLD_COM2') AS "OLD_COM2",
           max(c.value) FILTER (WHERE c.variable = 'OLD_COM3') AS "OLD_COM3",
           max(c.value) FILTER (WHERE c.variable = 'OLD_COM4') AS "OLD_COM4",
           max(c.value) FILTER (WHERE c.variable = 'OLD_COM5') AS "OLD_COM5",
           max(c.value) FILTER (WHERE c.variable = 'OLD_TOTAL_P') AS "OLD_TOTAL_P"
    FROM (SELECT entity, scenario, residency_based, unnest(range(first_year, last_year + 1)) AS year FROM scenarios) sp
    LEFT JOIN cur c ON c.entity = sp.entity AND c.scenario = sp.scenario AND c.year = sp.year
    GROUP BY sp.entity, sp.scenario, sp.year, sp.residency_based
),
q AS (
    SELECT *,
           (0 + coalesce("OLD_IMF", 0) + coalesce("OLD_IDA1", 0) + coalesce("OLD_IDA2", 0) + coalesce("OLD_MULTI1", 0) + coalesce("OLD_MULTI2", 0) + coalesce("OLD_MULTI3", 0) + coalesce("OLD_OTH_MULTI1", 0) + coalesce("OLD_OTH_MULTI2", 0) + coalesce("OLD_OTH_MULTI3", 0) + coalesce("OLD_PC1", 0) + coalesce("OLD_PC2", 0) + coalesce("OLD_PC3", 0) + coalesce("OLD_PC4", 0) + coalesce("OLD_PC5", 0) + coalesce("OLD_NPC1", 0) + coalesce("OLD_NPC2", 0) + coalesce("OLD_NPC3", 0) + coalesce("OLD_NPC4", 0) + coalesce("OLD_NPC5", 0) + coalesce("OLD_COM1", 0) + coalesce("OLD_COM2", 0) + coalesce("OLD_COM3", 0) + coalesce("OLD_COM4", 0) + coalesce("OLD_COM5", 0) ) AS edd_42,
           CASE WHEN residency_based THEN (coalesce("DS_dom_nr_lc", 0) + coalesce("DS_p_dom_nr_lc", 0)) / nullif("ENDA", 0) ELSE 0 END AS edd_50,
           CASE WHEN residency_based THEN coalesce("DS_dom_nr_fc", 0) + coalesce("DS_p_dom_nr_fc", 0) ELSE 0 END AS edd_51,
           CASE WHEN residency_based THEN coalesce("DS_dom_fc", 0) + coalesce("DS_p_dom_fc", 0) ELSE 0 END AS edd_53,
           CASE WHEN residency_based THEN coalesce("DS_p_dom_nr_lc", 0) / nullif("ENDA", 0) + coalesce("DS_p_dom_nr_fc", 0)
                ELSE coalesce("DS_p_dom_fc", 0) + coalesce("DS_p_dom_nr_fc", 0) END AS edd_56,
           CASE WHEN residency_based THEN coalesce("DS_dom_nr_lc", 0) / nullif("ENDA", 0) + coalesce("DS_dom_nr_fc", 0)
                ELSE coalesce("DS_dom_fc", 0) + coalesce("DS_dom_nr_fc", 0) END AS edd_57
    FROM p
)
SELECT entity, scenario, year, edd_50, edd_51, edd_50 + edd_51 AS edd_49, edd_53, edd_56, edd_57,
       edd_56 + edd_57 AS edd_55, edd_42 + edd_56 + edd_57 AS edd_61,
       coalesce("OLD_TOTAL_P", 0) + edd_56 AS edd_62,
       (edd_42 + edd_56 + edd_57) - (coalesce("OLD_TOTAL_P", 0) + edd_56) AS edd_63
FROM q
