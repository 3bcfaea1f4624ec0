import csv
import datetime as dt
import io
import os
import tempfile
import uuid

import pytest

from builders import body, reply, responses
from wxrollup import schemas
from wxrollup.sources.archive import read_archive, write_archive
from wxrollup.sources.csv_reports import HEADER, export_csv, read_report_csv, scan_export_lines


def fresh(tmp_root=None):
    return os.path.join(tmp_root or tempfile.mkdtemp(prefix="wxrollup-test-"), uuid.uuid4().hex)


# Report rows made up for the tests, with the awkward texts a city label can hold.
TRICKY = [
    ("01-01-2024", "Norheç, North", "10.3°C", "-0.1°C", "4.92°C", "0.0mm", "0.0mm"),
    ("01-01-2024", 'The "Point"', "1.0°C", "0.0°C", "0.5°C", "1.2mm", "0.05mm"),
    ("01-01-2024", "  Padded  ", None, None, None, None, None),
    ("01-01-2024", "", "29.0°C", "27.0°C", "27.77°C", "10.2mm", "0.43mm"),
    ("01-01-2024", "Two\nLines", "1.0°C", "1.0°C", "1.0°C", "0.0mm", "0.0mm"),
    ("02-01-2024", None, "1.0°C", "1.0°C", "1.0°C", "0.0mm", "0.0mm"),
]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip(spark, single_file):
    df = spark.createDataFrame(TRICKY, schemas.REPORT).repartition(3)
    path = fresh()
    export_csv(df, path, single_file=single_file)
    back = read_report_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(TRICKY, key=repr)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    if single_file:
        assert len(parts) == 1
    for f in parts:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            text = fh.read()
        assert text.startswith(HEADER + "\n") and text.count(HEADER) == 1


def test_csv_quotes_outer_spaces_and_leaves_the_header_plain(spark):
    rows = [r for r in TRICKY if "\n" not in (r[1] or "")] + [("03-01-2024", " Velm ", None, "1.0°C", None, None, "0.0mm")]
    path = fresh()
    export_csv(spark.createDataFrame(rows, schemas.REPORT), path, single_file=True)
    part, = (f for f in os.listdir(path) if f.startswith("part-"))
    with open(os.path.join(path, part), encoding="utf-8", newline="") as fh:
        lines = fh.read().split("\n")
    assert lines[0] == HEADER and lines[-1] == "" and len(lines) == len(rows) + 2
    assert '03-01-2024," Velm ",,1.0°C,,,0.0mm' in lines and '01-01-2024,"  Padded  ",,,,,' in lines
    assert sorted(map(tuple, read_report_csv(spark, path).collect()), key=repr) == sorted(rows, key=repr)


def test_csv_export_replaces_folder(spark):
    path = fresh()
    export_csv(spark.createDataFrame(TRICKY, schemas.REPORT), path)
    export_csv(spark.createDataFrame(TRICKY[:1], schemas.REPORT), path)
    assert read_report_csv(spark, path).count() == 1


def test_csv_reordered_header_fails(spark):
    path = fresh()
    os.makedirs(path)
    cols = HEADER.split(",")
    cols[2], cols[3] = cols[3], cols[2]
    with open(os.path.join(path, "part-00000-x-c000.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(cols) + "\n01-01-2024,A,1.0°C,0.0°C,0.5°C,0.0mm,0.0mm\n")
    with pytest.raises(Exception):
        read_report_csv(spark, path).collect()


def test_csv_folder_without_parts_fails(spark):
    path = fresh()
    os.makedirs(path)
    with pytest.raises(Exception):
        read_report_csv(spark, path).collect()


def _lines(rows):
    """Export folders given as lines (made up for the tests)."""
    return [(d, f, i, line) for d, f, i, line in rows]


def test_export_line_scan_against_python_csv(spark):
    good = ["01-01-2024,A,1.0°C,0.0°C,0.5°C,0.0mm,0.0mm",
            '01-01-2024,"B, with comma",1.0°C,0.0°C,0.5°C,,0.0mm',
            '01-01-2024,"Q ""quoted""",1.0°C,0.0°C,0.5°C,0.0mm,0.0mm',
            '01-01-2024," spaced ",1.0°C,0.0°C,0.5°C,0.0mm,0.0mm']
    swapped = HEADER.replace("Min_temperature,Avg_temperature", "Avg_temperature,Min_temperature")
    rows = ([("d1", "part-00000-a-c000.csv", 1, HEADER)]
            + [("d1", "part-00000-a-c000.csv", i + 2, ln) for i, ln in enumerate(good)]
            + [("d1", "part-00001-a-c000.csv", 1, HEADER), ("d1", "part-00001-a-c000.csv", 2, good[0]),
               ("d1", "_SUCCESS", 0, None),
               ("d2", "_SUCCESS", 0, None),
               ("d3", "part-00000-b-c000.csv", 1, swapped), ("d3", "part-00000-b-c000.csv", 2, good[0]),
               ("d4", "part-00000-c-c000.csv", 1, HEADER), ("d4", "part-00000-c-c000.csv", 2,
                                                            "01-01-2024,,1.0°C,0.0°C,0.5°C,0.0mm,0.0mm")])
    lines = spark.createDataFrame(_lines(rows), schemas.CSV_EXPORTS)
    records, failures = scan_export_lines(lines)
    expected = []
    for ln in good + [good[0]]:
        rec = next(csv.reader(io.StringIO(ln)))
        expected.append(tuple(["d1"] + [v if v != "" else None for v in rec]))
    expected.append(("d4", "01-01-2024", None, "1.0°C", "0.0°C", "0.5°C", "0.0mm", "0.0mm"))
    assert sorted(map(tuple, records.collect()), key=repr) == sorted(expected, key=repr)
    assert {(r.export_dir, r.reason) for r in failures.collect()} == {("d2", "no_part_files"), ("d3", "bad_header")}
    _, strict = scan_export_lines(lines, require_keys=True)
    assert ("d4", "missing_key") in {(r.export_dir, r.reason) for r in strict.collect()}


def test_archive_rewrite_replaces_only_its_days(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [reply(1, 1, d1, body([1.0], [0.0])), reply(2, 1, d2, body([2.0], [0.0])),
            reply(2, 1, d2, body([2.0], [0.0]))]   # an identical copy, kept by the archive
    path = fresh()
    write_archive(responses(spark, rows), path)
    assert read_archive(spark, path).count() == 3
    write_archive(responses(spark, [reply(3, 1, d1, "  {\n \"x\": 1}\n")]), path)
    back = {(r.response_id, r.obs_date, r.body) for r in read_archive(spark, path).collect()}
    assert back == {(3, d1, "  {\n \"x\": 1}\n"), (2, d2, body([2.0], [0.0]))}
