"""From landed CSV files to a profile, in one run."""

import csv
import hashlib
import os

import pytest

from fleetcost.plans import publish
from fleetcost.sources.landing import LandingError
from fleetcost.sources.schemas import TRACE_SCHEMAS
from fleetcost.sources.tables import Tables


@pytest.fixture()
def landing(tmp_path):
    """Made-up trace files with text that CSV has to quote, and their manifest."""
    folder = tmp_path / "landing"
    folder.mkdir()
    rows = {table: [[""] * len(schema)] for table, schema in TRACE_SCHEMAS.items()}
    rows["gpu_tasks"] = [[f"job{k}", role, "1", "Failed", "0", "9", "100", "1", "50", "T4"] for k, role in enumerate(["a,b", ' "q" ', "two\nlines", "two\nlines"])]
    for table, lines in rows.items():
        with open(folder / f"{table}.csv", "w", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows(lines)
    files = [(name, hashlib.sha256((folder / name).read_bytes()).hexdigest()) for name in os.listdir(folder)]
    return str(folder), files


def test_checked_converted_and_profiled(spark, landing, tmp_path):
    folder, files = landing
    report = publish.landed_trace_report(spark, folder, spark.createDataFrame(files, "file string, sha256 string"), str(tmp_path / "out"))
    found = {(r.section, r.row_key, r.metric): r.value for r in report.collect()}
    assert found["table_sizes", "gpu_tasks", "n"] == 4
    roles = {key for section, key, _ in found if section == "role_distribution"}
    assert roles == {"a,b", ' "q" ', "two\nlines"}
    assert Tables(spark, str(tmp_path / "out" / "bronze")).gpu_jobs.first().job_name is None


def test_a_damaged_file_stops_the_run_before_any_table(spark, landing, tmp_path):
    folder, files = landing
    with open(os.path.join(folder, "gpu_jobs.csv"), "a") as f:
        f.write("x")
    with pytest.raises(LandingError, match="mismatch: 1"):
        publish.landed_trace_report(spark, folder, spark.createDataFrame(files, "file string, sha256 string"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
