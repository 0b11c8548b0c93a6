"""One job per report. Each queries the stored tables, writes the report and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.catalog import job
from roadledger.plans.reports import layouts, questions
from roadledger.schemas import CHARGES, DAMAGES, PERSONS, RESTRICTIONS, UNITS
from roadledger.sources.scratch import resolve_output_folder, stage
from roadledger.sources.tables import read_table, read_tables


def publish_report(
    report: layouts.Report, result: DataFrame, output_dir: str | None
) -> DataFrame:
    """Materialise ``result`` once, write it as ``report`` and return it with the report's summary sentence, if any."""
    result = stage(result)
    report.write(result, resolve_output_folder(result.sparkSession, output_dir))
    return report.present(result)


@job
def male_fatality_crashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report 1: the number of crashes in which a male was killed."""
    result = questions.count_crashes_with_victim(read_table(spark, data_dir, PERSONS))
    return publish_report(layouts.MALE_FATALITIES, result, output_dir)


@job
def two_wheeler_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report 2: the number of motorcycles involved in crashes."""
    result = questions.count_units_of_style(read_table(spark, data_dir, UNITS))
    return publish_report(layouts.TWO_WHEELERS, result, output_dir)


@job
def top_state_female_crashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report 3: the plate state that appears in the most crashes involving a female."""
    result = questions.find_top_state(*read_tables(spark, data_dir, UNITS, PERSONS))
    return publish_report(layouts.FEMALE_CRASH_STATE, result, output_dir)


@job
def makes_by_casualty_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report 4: the makes ranked 5th to 15th by injuries plus deaths."""
    result = questions.rank_makes_by_casualties(read_table(spark, data_dir, UNITS))
    return publish_report(layouts.CASUALTY_MAKES, result, output_dir)


@job
def top_ethnicity_by_body_style(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report 5: the most frequent ethnic group among the people in each body style."""
    result = questions.find_top_ethnicities(
        *read_tables(spark, data_dir, UNITS, PERSONS)
    )
    return publish_report(layouts.STYLE_ETHNICITIES, result, output_dir)


@job
def top_alcohol_zips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report 6: the five ZIP codes with the most alcohol-positive people in crashed cars."""
    result = questions.rank_alcohol_zips(*read_tables(spark, data_dir, PERSONS, UNITS))
    return publish_report(layouts.ALCOHOL_ZIPS, result, output_dir)


@job
def insured_severe_no_property_damage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report 7: the number of crashes with a severely damaged insured car and no recorded property damage."""
    result = questions.count_crashes_without_property_damage(
        *read_tables(spark, data_dir, UNITS, DAMAGES)
    )
    return publish_report(layouts.NO_PROPERTY_DAMAGE, result, output_dir)


@job
def top_speeding_makes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report 8: the five makes with the most speeding charges against licensed car drivers."""
    result = questions.rank_speeding_makes(
        *read_tables(spark, data_dir, UNITS, RESTRICTIONS, CHARGES)
    )
    return publish_report(layouts.SPEEDING_MAKES, result, output_dir)
