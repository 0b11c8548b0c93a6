SELECT crash_id, count(*) AS person_rows FROM persons GROUP BY crash_id ORDER BY person_rows DESC, crash_id NULLS LAST
