import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.uploads import parse_uploads
from shelfwise.sources import files, tables
from shelfwise.sources.stores import AppendOnlyTable, UpsertTable
from tests.support import assert_rows_equal

KEY_AMOUNT_SCHEMA = "key bigint, amount bigint"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\\",
        "#",
        "é",
        "😀",
        "\x00",
        "null",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(1, 6)))

    rows = [
        (n, generate_text(), rng.choice([None, generate_text()]), generate_text())
        for n in range(3_000)
    ]
    rows.append((-1, 'long "text",\n' * 100_000, None, "end"))
    schema = "id bigint, first string, second string, third string"

    files.write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "table"))

    assert_rows_equal(files.read_csv(spark, str(tmp_path / "table"), schema), rows)


def test_json_documents_are_overwritten_and_read_as_none_when_invalid(spark, tmp_path):
    path = str(tmp_path / "new" / "metrics.json")
    assert files.read_json_document(spark, path) is None

    files.write_json_document(spark, path, {"old": 1})
    files.write_json_document(spark, path, {"é": None})
    assert files.read_json_document(spark, path) == {"é": None}
    for invalid_document in ('{"cut": ', "[1]"):
        files.write_text(spark, path, invalid_document)
        assert files.read_json_document(spark, path) is None


def test_raw_csv_files_are_read_by_header_and_numbered_in_order(spark, tmp_path):
    header = "review/text,Price,User_id,Title,review/score\n"
    (tmp_path / "a.csv").write_text(
        header + '"two\nlines, ""quoted""",9, u1,B1,5\nb\\,9,u2,B2,\n'
    )
    (tmp_path / "b.csv").write_text(
        header + "third one is the longest file" * 3 + ",9,u3,B3,1\n"
    )

    reviews_df = tables.read_raw_reviews(spark, str(tmp_path / "*.csv"))

    assert_rows_equal(
        reviews_df,
        [
            (1, "B1", " u1", "5", 'two\nlines, "quoted"', "", ""),
            (2, "B2", "u2", None, "b\\", "", ""),
            (3, "B3", "u3", "1", "third one is the longest file" * 3, "", ""),
        ],
    )


def test_file_and_upload_parsers_handle_crlf_consistently(spark, tmp_path):
    header = "Title,User_id,review/score,review/text,review/summary"
    records = [
        'B,u,5,"ab\r\nc",plain',
        'B,u,4,x,"quoted\r\nend"',
        "",
        "B,u,3,text,",
        "B,short",
    ]
    csv_texts = [
        line_ending.join([header, *records, ""]) for line_ending in ("\r\n", "\n")
    ]
    for name, text in zip("ab", csv_texts):
        (tmp_path / f"{name}.csv").write_bytes(text.encode())

    file_reviews_df = tables.read_raw_reviews(spark, str(tmp_path / "*.csv")).drop(
        "row_no"
    )

    uploads_df = spark.createDataFrame(
        [(text,) for text in csv_texts], "csv_text string"
    )
    assert_rows_equal(file_reviews_df, parse_uploads(uploads_df, keep=()))
    assert file_reviews_df.filter(F.col("review_text") == "ab\r\nc").count() == 2
    (tmp_path / "c.csv").write_text(
        "User_id,Title,review/score,review/text,review/summary\n"
    )
    with pytest.raises(ValueError, match="different headers"):
        tables.read_raw_reviews(spark, str(tmp_path / "*.csv"))


def test_readers_raise_on_missing_input_or_schema_mismatch(spark, tmp_path):
    (tmp_path / "other.csv").write_text("Title,Price\nB,9\n")
    spark.range(1).write.parquet(str(tmp_path / "other"))

    for read_fn in (tables.read_raw_reviews, tables.read_cleaned_reviews):
        with pytest.raises(FileNotFoundError):
            read_fn(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="published_lists"):
        tables.read_table(spark, str(tmp_path), "published_lists")
    with pytest.raises(ValueError, match="User_id"):
        tables.read_raw_reviews(spark, str(tmp_path / "other.csv"))
    with pytest.raises(ValueError, match="item_id"):
        tables.read_cleaned_reviews(spark, str(tmp_path / "other"))


def test_cleaned_table_allows_missing_optional_columns(spark, tmp_path):
    schema = (
        "item_id string, user_id string, rating float, review_text string, extra int"
    )
    spark.createDataFrame([("B", "u", 4.5, "Some text", 1)], schema).write.parquet(
        f"{tmp_path}/t"
    )

    reviews_df = tables.read_cleaned_reviews(spark, f"{tmp_path}/t")

    assert_rows_equal(reviews_df, [(1, "B", "u", "4.5", "Some text", "", "")])


def test_catalog_is_optional_and_supports_csv(spark, tmp_path, caplog):
    path = tmp_path / "books.csv"
    empty_catalog_df = tables.read_book_catalog(spark, str(path))
    assert empty_catalog_df.isEmpty()
    assert "No book metadata" in caplog.text

    header = "Title,image,description,authors,categories,ratingsCount"
    path.write_text(f"{header}\nB,x,,a,c,2\nC,,d,,,?\n")
    catalog_df = tables.read_book_catalog(spark, str(path))
    assert catalog_df.dtypes == empty_catalog_df.dtypes
    assert_rows_equal(
        catalog_df, [("B", None, "a", "c", 2.0), ("C", "d", None, None, None)]
    )


def simulate_incomplete_load(spark, load_dir):
    spark.createDataFrame([(99, 99)], KEY_AMOUNT_SCHEMA).write.parquet(str(load_dir))
    (load_dir / "_SUCCESS").unlink()


def test_append_only_table_keeps_first_row_per_key_and_ignores_incomplete_loads(
    spark, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, key="key")
    simulate_incomplete_load(spark, tmp_path / "load-stopped")
    assert not table.exists()

    for batch in (
        [(1, 10), (1, 10), (5, 50)],
        [],
        [(-2, 20)],
        *[[(5, 0), (7, 70), (-2, 0)]] * 2,
    ):
        table.append(spark.createDataFrame(batch, KEY_AMOUNT_SCHEMA))

    assert_rows_equal(table.read(), [(-2, 20), (1, 10), (5, 50), (7, 70)])


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize(("merge_every", "superseded"), [(2, 4), (3, 3), (16, 1)])
def test_upsert_is_idempotent_per_load(spark, tmp_path, merge_every, superseded):
    table = UpsertTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, add_up, merge_every)
    simulate_incomplete_load(spark, tmp_path / "load-000000000003-000000000001-9")

    for load_no in (0, 1, 1, 2, 3, 3, 4, 0):
        table.upsert(
            spark.createDataFrame([(0, 1), (load_no, 10)], KEY_AMOUNT_SCHEMA), load_no
        )

    assert_rows_equal(table.read(), [(0, 15), (1, 10), (2, 10), (3, 10), (4, 10)])
    assert len(table.superseded_folders()) == superseded
