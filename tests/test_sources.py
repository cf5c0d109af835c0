"""Extract CSV reading, CSV export round trips and the versioned layer store."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.sources.extract_csv import read_extract_csv
from workpulse.sources.store import LayerStore


def _csv(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _line(values: list[str]) -> str:
    return ",".join(values)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="workpulse-src-")


def test_reads_text_fields_under_headers(spark, folder):
    header = _line(list(hr.SOURCE_FIELDS))
    # Made-up values: a quoted comma, an en dash, a no-break space, outer spaces and an empty field.
    values = ['"41"', '"Yes"', '"Travel_Rarely"', '', '"Sales, EMEA"', '" 5 "'] + ['"x–y z"'] * 29
    path = _csv(folder, "hr_extract_test.csv", [header, _line(values)])
    row = read_extract_csv(spark, [path]).collect()[0]
    assert row.Age == "41" and row.Department == "Sales, EMEA" and row.DistanceFromHome == " 5 "
    assert row.DailyRate is None
    assert row.YearsWithCurrManager == "x–y z"
    assert row.source_file == "hr_extract_test.csv"


@pytest.mark.parametrize("extra", [[], ['"1"', '"2"']])
def test_short_or_long_line_fails(spark, folder, extra):
    header = _line(list(hr.SOURCE_FIELDS))
    values = ['"1"'] * (34 if not extra else 35) + extra
    path = _csv(folder, "bad.csv", [header, _line(values)])
    with pytest.raises(Exception):
        read_extract_csv(spark, [path]).collect()


def test_wrong_header_fails(spark, folder):
    names = list(hr.SOURCE_FIELDS)
    names[0] = "Years"
    path = _csv(folder, "renamed.csv", [_line(names), _line(['"1"'] * 35)])
    with pytest.raises(Exception):
        read_extract_csv(spark, [path]).collect()


def test_path_must_end_in_csv_and_exist(spark, folder):
    with pytest.raises(ValueError, match=r"\.csv"):
        read_extract_csv(spark, [os.path.join(folder, "extract.txt")])
    with pytest.raises(AnalysisException):
        read_extract_csv(spark, [os.path.join(folder, "missing.csv")])


def test_store_versions_commit_and_publish(spark, folder):
    store = LayerStore(spark, folder)
    with pytest.raises(LookupError):
        store.read("raw")
    v1 = store.write(spark.range(3), "raw", "v1")
    v2 = store.write(spark.range(5), "raw", "v2")
    assert store.read("raw").count() == 5 and store.read("raw", v1).count() == 3
    # A directory written without a commit is never read.
    spark.range(7).write.parquet(f"{store.version_path('raw', 'v3')}/attempt=stopped")
    assert store.read("raw").count() == 5
    with pytest.raises(LookupError):
        store.read("raw", "v3")
    with pytest.raises(LookupError):
        store.read_current("raw")
    store.publish(v2)
    assert store.read_current("raw").count() == 5
    assert LayerStore(spark, folder).latest_version("raw") == v2
