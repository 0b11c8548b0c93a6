"""Output paths and formats for each report. Downstream consumers depend on these file names, headers and templates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadledger.functions.text import sentence
from roadledger.sources import files
from roadledger.sources.sinks import write_report_csv


@dataclass(frozen=True)
class SentenceReport:
    """A report with at most one result row, written to a text file as a single sentence."""

    number: int
    template: str

    def path(self, output_dir: str) -> str:
        return files.join(output_dir, f"analysis_{self.number}_op.txt")

    def present(self, result_df: DataFrame) -> DataFrame:
        return result_df.withColumn(
            "sentence", sentence(self.template, *result_df.columns)
        )

    def write(self, result_df: DataFrame, output_dir: str) -> None:
        row = self.present(result_df).first()
        files.write_file(
            result_df.sparkSession,
            self.path(output_dir),
            row["sentence"] if row else "",
        )


@dataclass(frozen=True)
class TableReport:
    """A report with ranked rows, written to a folder containing a single CSV file."""

    number: int
    headings: dict[str, str]
    order: tuple[str, ...]

    def path(self, output_dir: str) -> str:
        return files.join(output_dir, f"analysis_{self.number}_op")

    def present(self, result_df: DataFrame) -> DataFrame:
        return result_df

    def write(self, result_df: DataFrame, output_dir: str) -> None:
        write_report_csv(result_df, self.path(output_dir), self.headings, self.order)


Report = SentenceReport | TableReport

MALE_FATALITIES = SentenceReport(1, "Number of crashes in which male person killed: %s")
TWO_WHEELERS = SentenceReport(2, "Two wheelers booked for crashes: %s")
FEMALE_CRASH_STATE = SentenceReport(
    3, "%s state has highest number of accidents(%s) involving females."
)
CASUALTY_MAKES = TableReport(
    4,
    headings={
        "veh_make_id": "VEH_MAKE_ID",
        "casualty_count": "sum(death_injury_count)",
        "injury_rank": "injury_rank",
    },
    order=("injury_rank", "veh_make_id"),
)
STYLE_ETHNICITIES = TableReport(
    5,
    headings={
        "veh_body_styl_id": "VEH_BODY_STYL_ID",
        "prsn_ethnicity_id": "PRSN_ETHNICITY_ID",
        "person_count": "count(PRSN_ETHNICITY_ID)",
        "body_ethnic_rank": "body_ethnic_rank",
    },
    order=("veh_body_styl_id", "prsn_ethnicity_id"),
)
ALCOHOL_ZIPS = TableReport(
    6,
    headings={"drvr_zip": "DRVR_ZIP", "person_count": "count", "zip_rank": "zip_rank"},
    order=("zip_rank", "drvr_zip"),
)
NO_PROPERTY_DAMAGE = SentenceReport(
    7,
    "Count of Distinct Crash IDs where No Damaged Property was observed and Damage Level is above 4 and car\n"
    "    avails Insurance:%s",
)
SPEEDING_MAKES = TableReport(
    8, headings={"veh_make_id": "VEH_MAKE_ID"}, order=("make_rank", "veh_make_id")
)

REPORTS: tuple[Report, ...] = (
    MALE_FATALITIES,
    TWO_WHEELERS,
    FEMALE_CRASH_STATE,
    CASUALTY_MAKES,
    STYLE_ETHNICITIES,
    ALCOHOL_ZIPS,
    NO_PROPERTY_DAMAGE,
    SPEEDING_MAKES,
)
