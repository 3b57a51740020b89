"""Small test input tables covering edge cases. All names, records and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tabwright.plans.passengers import HEADERS, SCHEMA

PASSENGER_SCHEMA = to_arrow_schema(SCHEMA)
UPDATE_SCHEMA = pa.schema(
    [
        ("update_id", pa.int64()),
        ("changed_at", pa.timestamp("us")),
        ("dataset", pa.string()),
        *PASSENGER_SCHEMA,
    ]
)

# About a third of the passengers belong to one travel group and share these values.
TRAVEL_GROUP_FIELDS = {
    "age": 30.0,
    "sibsp": 0,
    "parch": 0,
    "ticket": "BLOCK 1",
    "fare": 7.1,
    "cabin": None,
    "embarked": "S",
}

EDGE_CASE_VALUES = {
    "survived": [None, 2, -1],
    "pclass": [None, 0, 10],
    "full_name": [
        None,
        "",
        "NA",
        "Ash, . Empty",
        "Ash, Col. First, Mr. Second",
        "Ash, x_1. First, Dr. Second",
        "Ash, . First, Miss. Second",
        "Ash, the Countess. Of",
        "Ash, Señora. Wide",
        "Ash, Sen\u0303ora. Combined",
        "Ash,\u00a0Mr. Unbroken",
        "Ash, MR. Loud",
        ' Ash, Rev. "Quoted" \\ back\\"\nnext line ',
        "Ash" * 2000 + ", Master. Late",
    ],
    "sex": [None, "", "Female", "female "],
    "age": [None, math.nan, math.inf, -math.inf, -1.0, 7.0, 16.0, 60.0, 0.0, -0.0],
    "sibsp": [None, 5, 10, -1],
    "parch": [None, 2, 11],
    "ticket": [None, "", " 12", "LINE", "a\tb", "PC  17", "none 1"],
    "fare": [None, math.nan, math.inf, 0.0, 50.0, 100.0, 1e6],
    "cabin": ["", "c12", "77", "É1 B2"],
    "embarked": [None, "", "s", "S ", "\U0001f6a2", "\uff31", "a.b`c"],
}

# Each suffix is appended to a valid ID to form a training CSV line.
EDGE_CASE_LINE_SUFFIXES = [
    '1,3,"Ash, Mr. Cut',
    "1,3,Ash, Mr. Comma,male,22,0,0,T,7,,S",
    '1,3,A"sh,male,22,0,0,T,7,,S',
    '1,3,"Ash"x,male,22,0,0,T,7,,S',
    '1,3, "Ash",male,22,0,0,T,7,,S',
    '1,3,"Ash\\",male,22,0,0,T,7,,S',
    '1,3,"A""""sh""",male,22,0,0,"""",7,"",S',
    '"1","+3","NA",N/A,"NaN",NULL,-0,na,1E+2," ",S\r',
    "1,3,Ash,male,22.,0,0,T,7,,S",
    "1,3,Ash,male,.5,0,0,T,7,,S",
    "1,3,Ash,male, 22,0,0,T,7,,S",
    "1,3,Ash,male,22,0,0,T,1e999,,S",
    "1,3,Ash,male,Infinity,0,0,T,7d,,S",
    "1,3.0,Ash,male,22,0,0,T,7,,S",
    "1,2147483648,Ash,male,22,0,0,T,7,,S",
    "1,\u0663,Ash,male,22,0,0,T,7,,S",
    "1,0000000000000000000003,Ash,male,22,0,0,T,7,,S,",
    "1,0000000000000000000003,Ash,male,22,0,0,T,7,,",
    '1,3,"' + 'long "" ' * 5000 + '",male,22,0,0,T,7,,S',
]


def generate_passenger(
    passenger_id: int | None, rng: random.Random, edge_case_rate: float = 0.0
) -> dict:
    """Generate a passenger record whose label correlates with sex and class.

    Each field except the ID is replaced by an edge-case value with probability ``edge_case_rate``.
    """
    is_female = rng.random() < 0.4
    in_travel_group = rng.random() < 1 / 3
    pclass = 3 if in_travel_group else rng.choice([1, 2, 3])
    record = {
        "passenger_id": passenger_id,
        "survived": int(rng.random() < 0.05 + 0.7 * is_female + 0.1 * (3 - pclass)),
        "pclass": pclass,
        "full_name": f"Ash{rng.randrange(99)}, {rng.choice(['Mrs', 'Miss']) if is_female else 'Mr'}. Example",
        "sex": "female" if is_female else "male",
        "age": rng.randrange(1, 150) / 2,
        "sibsp": rng.choice([0, 0, 1]),
        "parch": rng.choice([0, 0, 1]),
        "ticket": str(rng.randrange(150)),
        "fare": round(rng.expovariate(1 / 40), 2),
        "cabin": rng.choice([None, None, "C85"]),
        "embarked": rng.choice("SSCQ"),
    }
    record |= TRAVEL_GROUP_FIELDS if in_travel_group else {}
    return record | {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < edge_case_rate
    }


def format_csv_line(values) -> str:
    """Format values as a CSV record with no line terminator, replacing embedded line feeds with spaces."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", " ")


def generate_input_files(rng: random.Random) -> dict[str, list[str]]:
    """Generate CSV lines keyed by input file path. About a third of the training lines share one ID."""
    test_columns = [name for name in HEADERS if name != "survived"]
    train = [
        generate_passenger(rng.choice([7, i, i]), rng, 0.03) for i in range(1000, 1600)
    ]
    test = [generate_passenger(i // 2, rng, 0.05) for i in range(6000, 6120)]
    invalid_ids = ["", "NA", "9223372036854775808", "x"]
    return {
        "a/train.csv": [
            format_csv_line(row) + "\r"
            for row in [HEADERS.values(), *map(dict.values, train)]
        ],
        "a/test.csv": [
            format_csv_line(row[name] for name in test_columns)
            for row in [HEADERS, *test]
        ],
        "b/train.csv": [
            "\ufeff" + format_csv_line(HEADERS.values()),
            *[
                f"{2**40 + i},{suffix}"
                for i, suffix in enumerate(EDGE_CASE_LINE_SUFFIXES)
            ],
            *[f"{invalid_id},1,3,Ash,male,22,0,0,T,7,,S" for invalid_id in invalid_ids],
            *["", "\r", "\r\r", " ", ",,,,,,,,,,,", format_csv_line(HEADERS.values())],
        ],
        "b/extra.csv": [
            "header",
            "1,3,Ash,male,22,0,0,T,7,,S",
            "1,1,3,Ash,male,22,0,0,T,7,,S",
        ],
        "c/test.csv": [format_csv_line(HEADERS[name] for name in test_columns)],
    }


def generate_edge_case_tables() -> dict[str, pa.Table]:
    """Generate all input tables with nulls, infinities, ties, hot keys, duplicates and IDs exceeding 32 bits."""
    rng = random.Random(11)
    ids = [2**33 + offset for offset in rng.sample(range(5000), 900)]
    train = [generate_passenger(passenger_id, rng, 0.12) for passenger_id in ids[:700]]
    test = [generate_passenger(passenger_id, rng, 0.2) for passenger_id in ids[700:]]
    test[0] |= {"parch": 9, "embarked": "X"}

    updates = [
        generate_passenger(
            rng.choice([None, ids[0], ids[0], ids[-1], -5, *rng.sample(ids, 6)]),
            rng,
            0.2,
        )
        | {
            "update_id": update_id,
            "changed_at": datetime(2024, 3, 1, 23, 30)
            + timedelta(hours=12 * rng.randrange(8)),
            "dataset": rng.choice(["train"] * 5 + ["test"] * 3 + [None, "Train"]),
        }
        | ({"changed_at": None} if update_id % 17 == 0 else {})
        for update_id in range(300)
    ]
    submission = [
        {"passenger_id": passenger_id, "survived": rng.choice([0, 1, 0, 1, None, 2])}
        for passenger_id in ids[690:-9]
    ]
    submission += [
        *rng.sample(submission, 20),
        *[submission[0]] * 90,
        {"passenger_id": None, "survived": 1},
    ]
    lines = [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for file_name, file_lines in generate_input_files(rng).items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    documents = [
        {
            "doc_id": doc_id,
            "lang": rng.choice(["en", "EN", "", None]),
            "source": rng.choice(["web", "book"]),
        }
        for doc_id in range(80)
    ]
    labels = [
        {"doc_id": doc_id, "quality": rng.choice([0, 1, None]), "toxic": 0}
        for doc_id in range(20, 100)
    ]
    return {
        "passengers_train": pa.Table.from_pylist(train, PASSENGER_SCHEMA),
        "passengers_test": pa.Table.from_pylist(test, PASSENGER_SCHEMA).drop_columns(
            "survived"
        ),
        "passenger_updates": pa.Table.from_pylist(
            updates + rng.sample(updates, 40), UPDATE_SCHEMA
        ),
        "draft_submission": pa.Table.from_pylist(submission, PASSENGER_SCHEMA).select(
            ["passenger_id", "survived"]
        ),
        "manifest_lines": pa.Table.from_pylist(
            [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]
        ),
        "documents": pa.Table.from_pylist(documents),
        "labels": pa.Table.from_pylist(labels),
    }


def write_tables(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to a Parquet file in ``data_dir`` and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
