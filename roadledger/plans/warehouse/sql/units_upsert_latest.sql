SELECT crash_id, unit_nbr, report_ts, vin, veh_make_id, fin_resp_type_id, veh_dmag_scl_1_id, tot_injry_cnt, death_cnt
FROM units
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY crash_id, unit_nbr
    ORDER BY
        report_ts DESC NULLS LAST,
        vin DESC NULLS LAST,
        veh_make_id DESC NULLS LAST,
        fin_resp_type_id DESC NULLS LAST,
        veh_dmag_scl_1_id DESC NULLS LAST,
        tot_injry_cnt DESC NULLS LAST,
        death_cnt DESC NULLS LAST
) = 1
