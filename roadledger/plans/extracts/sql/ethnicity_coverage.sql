SELECT prsn_gndr_id, prsn_injry_sev_id, count(*) AS person_rows, count(prsn_ethnicity_id) AS with_ethnicity
FROM persons
GROUP BY prsn_gndr_id, prsn_injry_sev_id
