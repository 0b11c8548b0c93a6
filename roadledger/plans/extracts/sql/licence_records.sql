SELECT * FROM restrictions WHERE drvr_lic_restric_id <> 'UNLICENSED'
