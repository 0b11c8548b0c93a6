SELECT crash_id, unit_nbr, prsn_alc_rslt_id, drvr_zip FROM persons WHERE drvr_zip IS NOT NULL
