"""Expected output lines for the eight reports, computed from each report's reference SQL."""

from roadledger.catalog import get_reference_sql
from roadledger.plans.reports import layouts, single
from tests.support.plain_sql import run_sql

_JOBS = (
    single.male_fatality_crashes,
    single.two_wheeler_count,
    single.top_state_female_crashes,
    single.makes_by_casualty_rank,
    single.top_ethnicity_by_body_style,
    single.top_alcohol_zips,
    single.insured_severe_no_property_damage,
    single.top_speeding_makes,
)


def _format_csv_field(value) -> str:
    text = "" if value is None else str(value).strip()
    return f'"{text}"' if "," in text else text


def expected_report_lines(data_dir: str) -> list[tuple[int, str]]:
    expected = []
    for report, job in zip(layouts.REPORTS, _JOBS, strict=True):
        rows = run_sql(data_dir, get_reference_sql(job))
        if isinstance(report, layouts.SentenceReport):
            lines = [line for row in rows for line in row[-1].split("\n")]
        else:
            lines = [
                ",".join(map(_format_csv_field, row[: len(report.headings)]))
                for row in [[*report.headings.values()], *rows]
            ]
        expected += [(report.number, line) for line in lines if line]
    return expected
