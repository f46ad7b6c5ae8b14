import csv
import io
import random
from datetime import datetime

from shelfwise.operators import uploads
from shelfwise.sources.schemas import REVIEW_CSV_COLUMNS, REVIEW_UPLOADS
from tests.support import assert_rows_equal

EXPECTED_COLUMNS = list(REVIEW_CSV_COLUMNS)
REQUIRED_HEADER = "Title,User_id,review/score,review/text"


def create_uploads_df(spark, csv_texts):
    rows = [
        (n, f"{n}.csv", datetime(2025, 1, 1), text) for n, text in enumerate(csv_texts)
    ]
    return spark.createDataFrame(rows, REVIEW_UPLOADS)


def generate_random_csv(rng):
    header = EXPECTED_COLUMNS[:4] + rng.sample(
        [*EXPECTED_COLUMNS[4:], "Edition", "a,b"], rng.randrange(5)
    )
    rng.shuffle(header)
    fragments = ["a", " ", ",", '"', '""', "\n", "\r\n", "\n\n", "\\", "é", "#"]
    records = [
        [
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 10))
        ]
        for _ in range(rng.randrange(6))
    ]
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    for record in [header, *records]:
        buffer.write(line_ending * rng.randrange(2))
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(record)
    expected_rows = [
        [
            (fields.get(name) or None) if name in header else ""
            for name in EXPECTED_COLUMNS
        ]
        for fields in (dict(zip(header, record)) for record in records)
    ]
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending])), expected_rows


def test_parse_uploads_round_trips_csv_module_output(spark):
    rng = random.Random(3)
    csv_texts, records = zip(*(generate_random_csv(rng) for _ in range(400)))
    expected = [
        (n, *record)
        for n, file_records in enumerate(records)
        for record in file_records
    ]

    assert_rows_equal(
        uploads.parse_uploads(create_uploads_df(spark, csv_texts)), expected
    )


def test_parse_uploads_preserves_long_fields_and_tolerates_malformed_files(spark):
    long_text = 'say "hi",\n' * 50_000
    escaped_text = long_text.replace('"', '""')
    # The last two files are intentionally malformed.
    csv_texts = [
        f'{REQUIRED_HEADER}\nb,u,5,"{escaped_text}"',
        None,
        "",
        "Title,User_id\nb,u",
        f'{REQUIRED_HEADER}\nb,u,5,"never closed\nc,v,4,x',
        '"""\x00\x01',
    ]
    parsed_rows = uploads.parse_uploads(create_uploads_df(spark, csv_texts)).collect()

    assert [tuple(row) for row in parsed_rows if row.upload_id < 4] == [
        (0, "b", "u", "5", long_text, "", "")
    ]


def test_check_headers_reports_status_and_missing_columns(spark):
    cases = {
        None: ("empty", EXPECTED_COLUMNS),
        "\n\r\n": ("empty", EXPECTED_COLUMNS),
        " \nTitle": ("unrecognised", EXPECTED_COLUMNS),
        "title, User_id": ("unrecognised", EXPECTED_COLUMNS),
        ",review/time,": ("incomplete", EXPECTED_COLUMNS[:5]),
        f"\r\n{REQUIRED_HEADER}\r\nb,u,5,text": ("ok", EXPECTED_COLUMNS[4:]),
        ",".join(f'"{name}"' for name in reversed(EXPECTED_COLUMNS)): ("ok", []),
    }
    header_checks_df = uploads.check_headers(create_uploads_df(spark, cases)).drop(
        "file_name"
    )

    assert_rows_equal(
        header_checks_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_latest_upload_is_selected_by_timestamp_then_id(spark):
    earlier_ts = datetime(2025, 1, 1)
    later_ts = datetime(2025, 1, 2)
    rows = [
        (9, "a", earlier_ts, "x"),
        (1, "a", later_ts, "x"),
        (2, "a", later_ts, None),
        (3, "A", earlier_ts, "x"),
    ]

    latest_df = uploads.newest_versions(spark.createDataFrame(rows, REVIEW_UPLOADS))

    assert_rows_equal(latest_df.select("file_name", "upload_id"), [("a", 2), ("A", 3)])
