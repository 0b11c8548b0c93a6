SELECT drvr_lic_restric_id, count(*) AS restriction_rows
FROM restrictions
GROUP BY drvr_lic_restric_id
ORDER BY restriction_rows DESC, drvr_lic_restric_id NULLS LAST
LIMIT 1
