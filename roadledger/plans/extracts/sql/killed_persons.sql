SELECT * FROM persons WHERE prsn_injry_sev_id = 'KILLED'
