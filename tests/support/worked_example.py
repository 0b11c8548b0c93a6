"""Five synthetic CSV files, small enough to verify every report by hand."""

from pathlib import Path

FILES = {
    "Units_use.csv": (
        "CRASH_ID,UNIT_NBR,VIN,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,FIN_RESP_TYPE_ID,"
        """VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,TOT_INJRY_CNT,DEATH_CNT,Desk No.
1,1,V01,"PASSENGER CAR, 4-DOOR",FORD,RED,TX,INSURED,DAMAGED 5,NA,2,2,A
1,2,V02,"PASSENGER CAR, 2-DOOR",TOYOTA,BLU,OK,INSURED,DAMAGED 6,,1,0,A
2,1,V03,MOTORCYCLE,HONDA,BLK,TX,NA,DAMAGED 7,NA,0,1,A
2,1,V03,MOTORCYCLE,HONDA,BLK,TX,NA,DAMAGED 7,NA,0,1,A
2,1,V03,MOTORCYCLE,HONDA,BLK,TX,NA,DAMAGED 7,NA,0,1,B
3,1,V05,POLICE MOTORCYCLE,HONDA,WHI,TX,INSURED,DAMAGED 1,NA,1,1,A
4,1,V06,POLICE CAR/TRUCK,FORD,WHI,TX,INSURED,,DAMAGED 7,3,,A
5,1,V07,"PASSENGER CAR, 4-DOOR",NA,RED,TX,INSURED,DAMAGED 5,NA,9,0,A
6,1,V08,"PASSENGER CAR, 4-DOOR",KIA,NA,NA,NA,DAMAGED 6,NA,NA,0,A
7,1,V09,VAN,GMC,RED,OK,INSURED,DAMAGED 4,NA,0,0,A
8,1,V10,"PASSENGER CAR, 2-DOOR",NISSAN,BLU,TX,INSURED,DAMAGED 10,NA,1,0,A
"""
    ),
    "Primary_Person_use.csv": """\
CRASH_ID,UNIT_NBR,PRSN_INJRY_SEV_ID,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,PRSN_ALC_RSLT_ID,DRVR_ZIP
1,1,KILLED,MALE,E1,Positive,07001
1,1,KILLED,MALE,E1,Positive,07001
1,2,NOT INJURED,FEMALE,E2,Negative,75001
2,1,KILLED,MALE,E2,Positive,75002
3,1,KILLED,FEMALE,E1,Negative,75003
4,1,NOT INJURED,MALE,E3,Positive,75004
5,1,NOT INJURED,FEMALE,E2,Positive,
6,1,NOT INJURED,FEMALE,,POSITIVE,75006
8,1,NOT INJURED,MALE,E1,Positive,75008
""",
    "Damages_use.csv": """\
REPORT_TS,CRASH_ID
2022-03-13 02:30:00,5
soon,7
""",
    "Restrict_use.csv": """\
crash_id,unit_nbr,drvr_lic_restric_id
1,1,NONE
1,2,UNLICENSED
4,1,NONE
5,1,NA
6,1,NONE
8,1,UNLICENSED
8,1,LENSES
""",
    "Charges_use.csv": """\
CHARGE,UNIT_NBR,CRASH_ID
FAIL TO CONTROL SPEED,1,1
SPEEDING,1,1
SPEEDING,2,1
UNSAFE SPEED,1,4
SPEEDING,1,5
SPEEDING,1,6
NO INSURANCE,1,7
SPEEDING,1,8
""",
}


def write_example(
    data_dir: Path, overrides: dict[str, str | None] | None = None
) -> str:
    """Write the example files to ``data_dir``. ``overrides`` maps a path to its contents, or to None to omit the file."""
    for name, text in {**FILES, **(overrides or {})}.items():
        if text is not None:
            (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (data_dir / name).write_text(text, encoding="utf-8")
    return str(data_dir)
