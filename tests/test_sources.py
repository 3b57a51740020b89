"""Tests for reading and writing CSV. The malformed lines and edge-case values are synthetic."""

from __future__ import annotations

import gzip
from itertools import product

import pytest
from pyspark.sql.types import StructType

from tabwright.frames import local_frame
from tabwright.plans import ingest, review
from tabwright.plans.passengers import DELIVERY_FORMAT, SUBMISSION_FORMAT
from tabwright.sources.csv_files import read_csv, read_csv_inferred, write_csv
from tabwright.sources.csv_headers import group_files_by_header
from tabwright.sources.csv_lines import (
    DeliveryFormat,
    FileSpec,
    validate_lines,
    read_lines,
)
from tests.helpers import assert_same_rows, csv_headers, physical_plan, with_settings

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, raw_line string"


def create_lines_df(spark, raw_lines, file_name="x/train.csv"):
    return local_frame(
        spark,
        [(index, file_name, index + 2, line) for index, line in enumerate(raw_lines)],
        LINE_SCHEMA,
    )


def reference_csv_fields(line: str) -> list[str] | None:
    """Parse a CSV line character by character and return its fields, or None if the quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == ("plain" if char == '"' else "closed"):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def test_parsing_matches_reference_for_all_short_lines(spark):
    raw_lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"\\', repeat=length)
    ]
    delivery_format = DeliveryFormat(
        StructType.fromDDL("x string, y string"), "x", [FileSpec("all", "", ["x", "y"])]
    )
    for row in validate_lines(
        create_lines_df(spark, raw_lines), delivery_format
    ).collect():
        fields = reference_csv_fields(row.raw_line)
        if fields is None or len(fields) != 2:
            assert row.reason == ("quoting" if fields is None else "field_count"), row
        else:
            assert (row.x or "", row.y or "", row.reason) == (
                *fields,
                None if fields[0] else "no_id",
            ), row


def test_validation_reports_first_applicable_rejection_reason(spark):
    expected = {
        ',x,3,"Ash': "quoting",
        ",x,3,Ash": "field_count",
        ",x,3,Ash,male,22,0,0,T,7,,S": "number",
        "NA,1,3,Ash,male,22,0,0,T,7,,S": "no_id",
        '+5,,3,"NA",male,2.5e1,0,0,T,7,,S \r': None,
    }
    validated_rows = validate_lines(
        create_lines_df(spark, list(expected)), DELIVERY_FORMAT
    ).collect()
    assert [row.reason for row in validated_rows] == list(expected.values())
    accepted = validated_rows[-1]
    assert (
        accepted.status,
        accepted.passenger_id,
        accepted.full_name,
        accepted.age,
        accepted.embarked,
    ) == ("accepted", 5, None, 25, "S ")


def test_validation_parses_each_line_once_without_shuffle(spark, awkward_dir):
    lines_df = spark.read.parquet(f"{awkward_dir}/manifest_lines.parquet")
    plan = physical_plan(
        validate_lines(lines_df, DELIVERY_FORMAT).where("status = 'accepted'")
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "a/test.csv": ["head", "", "x\r"],
        "a/train.csv": [f"line {number}\r" for number in range(3000)],
    }
    (tmp_path / "a").mkdir()
    (tmp_path / "notes.txt").write_text("not a delivery")
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join([*lines, ""]).encode())
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rows = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert [
        (row.file_name.split(f"{tmp_path}/")[1], row.line_no, row.raw_line)
        for row in rows
    ] == expected
    assert [row.line_id for row in rows] == list(range(1, len(expected) + 1))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = [
        "a",
        ",",
        '"',
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "#",
        "\x00",
        "\ufeff",
        "\U0001f6a2",
        "NA",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    df = local_frame(
        spark,
        [(text, index, text) for index, text in enumerate(texts)],
        "a string, n int, b string",
    )
    assert_same_rows(
        read_csv(spark, write_csv(df, str(tmp_path), "texts"), df.schema), df
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "any.csv").write_bytes(
        b'id,gappy,mixed,name\r\n1,4,1.5,"Ash, ""A"""\r\n2,NA,two,\r\n'
    )
    df = read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [
        ("id", "bigint"),
        ("gappy", "double"),
        ("mixed", "string"),
        ("name", "string"),
    ]
    assert df.collect() == [(1, 4.0, "1.5", 'Ash, "A"'), (2, None, "two", None)]


def test_import_loads_or_quarantines_every_data_line(spark, awkward_dir, tmp_path):
    ingest.import_passenger_files(spark, awkward_dir, str(tmp_path))
    output_dfs = [
        spark.read.parquet(f"{tmp_path}/records/destination={name}")
        for name in ("train", "test", "quarantine")
    ]
    lines = spark.read.parquet(f"{awkward_dir}/manifest_lines.parquet").collect()
    data_line_ids = [
        row.line_id
        for row in lines
        if row.line_no > 1 and row.raw_line not in ("", "\r")
    ]
    assert (
        sorted(row.line_id for df in output_dfs for row in df.collect())
        == data_line_ids
    )
    rejected_df = ingest.rejected_lines(spark, awkward_dir)
    assert_same_rows(output_dfs[-1].select(rejected_df.columns), rejected_df)


def test_exports_have_expected_headers(spark, awkward_dir, tmp_path):
    ingest.csv_round_trip(spark, awkward_dir, str(tmp_path))
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    assert csv_headers(tmp_path / "train.csv") == {header}
    assert csv_headers(tmp_path / "test.csv") == {header.replace("Survived,", "")}


def test_write_submission_overwrites_previous_output(
    spark, sample_dir, awkward_dir, tmp_path
):
    ingest.write_submission(spark, sample_dir, str(tmp_path))
    assert ingest.write_submission(spark, awkward_dir, str(tmp_path)).count() == 200
    assert csv_headers(tmp_path / "submission") == {"PassengerId,Survived"}


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [
        ([(1, 0), (2, 1)], (0, 0, True)),
        ([(1, 0), (2, 1), (None, 1)], (1, 0, False)),
        ([(1, 5), (1, 0)], (0, 3, False)),
    ],
)
def test_submission_validation_summary(spark, rows, verdict):
    submission_df = local_frame(spark, rows, "passenger_id bigint, survived int")
    expected_ids_df = local_frame(spark, [(1,), (2,)], "passenger_id bigint")
    assert SUBMISSION_FORMAT.verdict(
        submission_df, SUBMISSION_FORMAT.problems(submission_df, expected_ids_df)
    ).collect() == [verdict]


def test_merge_updates_is_idempotent(spark, awkward_dir, tmp_path):
    ingest.merge_passenger_updates(spark, awkward_dir, str(tmp_path))
    merged_dfs = {
        dataset: spark.read.parquet(str(tmp_path / dataset))
        for dataset in ("train", "test")
    }
    updates_df = spark.read.parquet(f"{awkward_dir}/passenger_updates.parquet")
    for dataset, remerged_df in ingest.merge_updates(merged_dfs, updates_df).items():
        assert_same_rows(remerged_df, merged_dfs[dataset])
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (
        quarantine_df.count()
        + sum(
            ingest.filter_valid_updates(updates_df, name).count() for name in merged_dfs
        )
        == updates_df.count()
    )


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    files = {
        "a [1]/train.csv/part-0.csv": "PassengerId,Pclass,Survived,Name,Sex,Fare,SibSp,Parch,Ticket,Age,Cabin,"
        'Embarked\n1,3,0,"Ash,\r\n""Al""\n",male,7.25,0,0,T,22,NA,S\n',
        "a [1]/train.csv/part-1.csv": '\ufeff"Embarked",Note,Cabin,Fare,Ticket,Parch,SibSp,Age,Sex,Pclass,Survived,'
        'PassengerId,Name\r\nC,x,,1,T,0,0,2,male,1,1,2,"Elm\nEd"\r\n\r\nC,x,,1,T,0,0,2,male,1,1,3, Oak \r\n'
        "C,x,,1\r\nC,x,,one,T,0,0,2,male,1,1,4,Fir\r\nC,x,,1,T,0,0,2,male,1,1,5,Fir,Fay\r\n",
        "test.csv": "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\r\n9,2,Yew,,,,,,,,\r\n",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content.encode())
    assert sorted(
        ingest.import_csv_folder(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).collect()
    ) == [
        ("test", 9, None, 2, "Yew", *[None] * 8),
        ("train", 1, 0, 3, 'Ash,\r\n"Al"\n', "male", 22.0, 0, 0, "T", 7.25, None, "S"),
        ("train", 2, 1, 1, "Elm\nEd", "male", 2.0, 0, 0, "T", 1.0, None, "C"),
        ("train", 3, 1, 1, " Oak ", "male", 2.0, 0, 0, "T", 1.0, None, "C"),
    ]
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "out/records/destination=quarantine")
    ).collect()
    assert sorted(row.reason for row in quarantined_rows) == [
        "field_count",
        "field_count",
        "number",
    ]
    with pytest.raises(ValueError, match="standard header"):
        ingest.read_csv_folder_lines(spark, str(tmp_path / "in"))
    (tmp_path / "in" / "train.csv").write_text(files["test.csv"])
    with pytest.raises(ValueError, match="must name each of .'Survived'."):
        ingest.import_csv_folder(spark, str(tmp_path / "in"))


def test_reading_headers_triggers_no_spark_jobs(spark, tmp_path):
    (tmp_path / "train.csv").write_text("a,b\n" + "1,2\n" * 1000)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    n_jobs = scheduler.numTotalJobs()
    assert list(
        group_files_by_header(spark, str(tmp_path), FileSpec("train", "train.csv", []))
    ) == ["a,b"]
    assert scheduler.numTotalJobs() == n_jobs


def test_group_files_by_header_handles_edge_cases(spark, tmp_path):
    files = {
        "plain 100% [1]+é.csv": b"a,b\n1,2\n",
        "marked.csv": "\ufeffa,b\n".encode(),
        "unended.csv": b"a,b",
        "zipped.csv.gz": gzip.compress(b"a,b\n1,2\n"),
        "returns.csv": b"a\rb\r\n1\r\n",
        "blank.csv": b"\na,b\n",
        "garbled.csv": b"a,\xff\n",
        "wide.csv": b"a," * 100_000 + b"\n",
        "empty.csv": b"",
        "empty.csv.gz": gzip.compress(b""),
        "mark.csv": "\ufeff".encode(),
    }
    (tmp_path / "train.csv").mkdir()
    for name, content in files.items():
        (tmp_path / "train.csv" / name).write_bytes(content)
    files_by_header = group_files_by_header(
        spark, str(tmp_path), FileSpec("train", "train.csv", [])
    )
    assert {
        header: [path.rpartition("/")[2] for path in paths]
        for header, paths in files_by_header.items()
    } == {
        "a,b": ["marked.csv", "plain 100% [1]+é.csv", "unended.csv", "zipped.csv.gz"],
        "a\rb\r": ["returns.csv"],
        "": ["blank.csv"],
        "a,\ufffd": ["garbled.csv"],
        "a," * 100_000: ["wide.csv"],
    }


def test_validation_summary_and_outcome_partitions_are_saved(
    spark, awkward_dir, tmp_path
):
    errors_df = ingest.check_submission(spark, awkward_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "verdict")).collect() == [
        (1, errors_df.count(), False)
    ]
    for outcome, n_rows in (
        review.split_by_class(spark, awkward_dir, str(tmp_path))
        .groupBy("outcome")
        .count()
        .collect()
    ):
        assert (
            spark.read.parquet(f"{tmp_path}/by_outcome/outcome={outcome}").count()
            == n_rows
        )
    assert len(list(tmp_path.glob("by_outcome/outcome=*"))) == 2
