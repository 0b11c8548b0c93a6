SELECT crash_id, unit_nbr, veh_lic_state_id, female_rows
FROM units
JOIN (SELECT crash_id, count(*) AS female_rows FROM persons WHERE prsn_gndr_id = 'FEMALE' GROUP BY ALL) USING (crash_id)
