import re
from pathlib import Path

import pytest

from roadledger.catalog import get_all_jobs
from roadledger.cli import main
from roadledger.sources import scratch
from tests.support.tables import timestamp_at
from tests.support.worked_example import write_example


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(
        line.startswith("top_speeding_makes ") and "Report 8" in line for line in lines
    )
    assert all(line.endswith(".") for line in lines)


def test_documented_jobs_match_catalog():
    text = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"\*\*`(\w+)`\*\*", text)) == sorted(get_all_jobs())


def test_exported_tables_pass_validation(spark, odd_dir, tmp_path, capsys):
    main(["export", "-id", odd_dir, "-od", str(tmp_path)])
    main(["check", "-id", str(tmp_path)])
    assert re.search(r"persons\| +640\| +640\|", capsys.readouterr().out)


def test_missing_file_exits_with_error(spark, tmp_path):
    input_dir = write_example(tmp_path, {"Units_use.csv": None})
    with pytest.raises(SystemExit, match="lacks Units_use.csv"):
        main(
            ["reports", "--input_dir", input_dir, "--output_dir", str(tmp_path / "out")]
        )


def test_jobs_run_on_imported_files_and_clean_up_scratch(spark, tmp_path, monkeypatch):
    scratch_dir, tables_dir, output_dir = (
        str(tmp_path / name) for name in ("shared", "tables", "out")
    )
    monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_dir)
    main(
        [
            "import",
            "--input-dir",
            write_example(tmp_path / "in"),
            "--output-dir",
            tables_dir,
        ]
    )
    for job in ("two_wheeler_count", "top_vehicle_colours"):
        main(["run", job, "--input-dir", tables_dir, "--output-dir", output_dir])

    damages_df = spark.read.parquet(f"{tables_dir}/damages.parquet").select(
        "crash_id", "report_ts", "damaged_property"
    )
    assert sorted(damages_df.collect()) == [
        ("5", timestamp_at(hours=2.5), None),
        ("7", None, None),
    ]
    # The two motorcycles differ only in a column that is not in the library's schema.
    assert (
        tmp_path / "out" / "analysis_2_op.txt"
    ).read_text() == "Two wheelers booked for crashes: 2"
    assert spark.read.parquet(f"{output_dir}/results/top_vehicle_colours").count() == 4
    assert not list((tmp_path / "shared").iterdir())
