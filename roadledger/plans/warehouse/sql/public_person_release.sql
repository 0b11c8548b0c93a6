WITH described AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(drvr_zip[:5], '[0-9]{5}') THEN drvr_zip[:5] END AS zip,
        CASE WHEN regexp_full_match(prsn_age, '[0-9]{1,2}') THEN prsn_age::INTEGER // 10 * 10 END AS age
    FROM (SELECT DISTINCT * FROM persons)
), level_0 AS (
    SELECT *, count(*) OVER (PARTITION BY zip, age, prsn_gndr_id, prsn_ethnicity_id) >= 5 AS at_0 FROM described
), level_1 AS (
    SELECT *, at_0 OR count(*) OVER (PARTITION BY at_0, zip[:3], age, prsn_gndr_id, prsn_ethnicity_id) >= 5 AS by_1
    FROM level_0
), level_2 AS (
    SELECT *, by_1 OR count(*) OVER (PARTITION BY by_1, age, prsn_gndr_id, prsn_ethnicity_id) >= 5 AS by_2 FROM level_1
)
SELECT
    CASE WHEN at_0 THEN 0 WHEN by_1 THEN 1 WHEN by_2 THEN 2 ELSE 3 END AS mask_level,
    CASE WHEN at_0 THEN zip WHEN by_1 THEN zip[:3] END AS zip_area,
    CASE WHEN by_2 THEN age END AS age_band,
    CASE WHEN by_2 THEN prsn_gndr_id END AS prsn_gndr_id,
    CASE WHEN by_2 THEN prsn_ethnicity_id END AS prsn_ethnicity_id,
    prsn_injry_sev_id,
    prsn_alc_rslt_id,
    prsn_rest_id
FROM level_2
