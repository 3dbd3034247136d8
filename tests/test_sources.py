"""Tests for file readers and versioned storage. All malformed input lines are synthetic."""

import csv
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import substring_index

from ratingsflow.queries import preparation
from ratingsflow.sources import storage
from ratingsflow.sources.catalog_csv import read_catalog
from ratingsflow.sources.details import parse_details, read_details
from ratingsflow.sources.rating_log import read_rating_blocks
from ratingsflow.sources.tables import CATALOG_SCHEMA, column_names
from ratingsflow.sources.titles import read_titles
from tests.comparison import assert_rows, collect_rows

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 1_024,
    "spark.sql.files.openCostInBytes": 0,
}


def test_read_titles_preserves_accents_commas_and_missing_values(spark, tmp_path):
    (tmp_path / "titles.csv").write_bytes(
        '1,2001,Café, Rain, and "You"\r\n\n2,NULL,Untitled\n3,1999\nx,1,y'.encode(
            "latin-1"
        )
    )
    expected = [
        (1, 1, 2001, 'Café, Rain, and "You"'),
        (3, 2, None, "Untitled"),
        (4, 3, 1999, None),
    ]
    assert_rows(read_titles(spark, str(tmp_path / "titles.csv")), expected)


def test_block_header_does_not_propagate_across_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "9,5,2005-01-01\n1:\n10,3,2005-09-06\n\n11,4\n2:\n3:\n10,5,2004-01-02\n"
    )
    (tmp_path / "b.txt").write_text("12,1,2005-01-01\nbad:\n13,1,2005-01-01\n")
    ratings = read_rating_blocks(
        spark, [str(tmp_path / "b.txt"), str(tmp_path / "a.txt")]
    )
    assert_rows(
        ratings.drop("file_name"),
        [(3, 1, 10, 3, "2005-09-06"), (8, 3, 10, 5, "2004-01-02")],
    )


def test_files_read_in_tiny_splits_match_parsed_tables(
    spark, configured, small_tables, raw_folder
):
    with configured(TINY_SPLITS_CONF):
        titles = read_titles(spark, f"{raw_folder}/titles.csv")
        details = read_details(spark, f"{raw_folder}/details.csv")
        ratings = read_rating_blocks(spark, f"{raw_folder}/ratings*.txt")
    assert_rows(
        titles, collect_rows(preparation.parse_title_lines(spark, small_tables))
    )
    assert_rows(
        details, collect_rows(preparation.parse_detail_records(spark, small_tables))
    )
    ratings_with_basename = ratings.withColumn(
        "file_name", substring_index("file_name", "/", -1)
    )
    assert_rows(
        ratings_with_basename,
        collect_rows(preparation.parse_rating_log(spark, small_tables)),
    )


def test_multiline_details_with_reordered_columns_match_csv_reader(
    spark, configured, tmp_path
):
    records = [
        '"ends in a break\n";1;plain',
        '"\n\n""x"";\n";2;"\n"',
        'a 12" disc;3;stray',
        '"a\nb";4;"c\n;""\nd"',
        "title;5;",
    ]
    text = "overview;extra;title\r\n" + "".join(
        record + "\r\n" for record in records * 30
    )
    (tmp_path / "details.csv").write_bytes(text.encode())
    expected = [
        (record_no, row["title"] or None, row["overview"])
        for record_no, row in enumerate(
            csv.DictReader(io.StringIO(text, newline=""), delimiter=";"), start=2
        )
    ]
    with configured(TINY_SPLITS_CONF):
        assert_rows(
            read_details(spark, str(tmp_path / "details.csv"), ["title", "overview"]),
            expected,
        )


@pytest.mark.parametrize("later", ["plain", '"two\nlines; ""quoted"""'])
def test_unclosed_quote_is_confined_to_its_line_and_logged(
    spark, configured, tmp_path, caplog, later
):
    valid_records = [
        f"movie {i};{later if i % 100 == 99 else 'plain'}" for i in range(500)
    ]
    (tmp_path / "details.csv").write_text(
        "\n".join(
            ["title;overview", 'broken;"never closed', *valid_records, 'last;"open']
        )
    )
    with configured(TINY_SPLITS_CONF):
        details = read_details(
            spark, str(tmp_path / "details.csv"), ["title", "overview"]
        )
    expected = [
        (record_no, *fields)
        for record_no, fields in enumerate(
            csv.reader(valid_records, delimiter=";"), start=3
        )
    ]
    assert_rows(
        details, [(2, "broken", '"never closed'), *expected, (503, "last", '"open')]
    )
    assert "2 records" in caplog.text and "the first is record 2" in caplog.text


def test_read_details_rejects_missing_required_columns(spark, tmp_path):
    (tmp_path / "details.csv").write_text("title;genres\nA;Drama\n")
    with pytest.raises(ValueError, match="lacks the columns .*overview"):
        read_details(spark, str(tmp_path / "details.csv"))


def test_parse_details_keeps_rows_with_long_fields_or_malformed_quotes(spark):
    overview = 'say "a;b"\n' * 100_000
    escaped = overview.replace('"', '""')
    records = spark.createDataFrame(
        [(1, f'1;;;;;"{escaped}";x'), (2, '2;"never closed;;')],
        "record_no bigint, record_text string",
    )
    parsed = dict(collect_rows(parse_details(records, ["overview"])))
    assert parsed.keys() == {1, 2}
    assert parsed[1] == overview


def test_read_catalog_parses_external_csv_leniently(spark, tmp_path):
    rows = '1, 2003.0, " A, b",Drama,abc,"3,75",,none,NaN, 12,"x\ny"\n2,soon,B,,1e3,,,,,,\n'
    (tmp_path / "catalog.csv").write_text(
        ",".join(column_names(CATALOG_SCHEMA)) + "\n" + rows
    )
    assert_rows(
        read_catalog(spark, str(tmp_path / "catalog.csv")),
        [
            (1, 2003, " A, b", "Drama", None, "3,75", None, "none", None, 12.0, "x\ny"),
            (2, None, "B", None, 1000.0, None, None, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_catalog_resolves_columns_by_name_with_lf_or_crlf(
    spark, tmp_path, line_end
):
    fieldnames = [
        "note",
        *column_names(CATALOG_SCHEMA)[:2:-1],
        "release_year",
        "movie_id",
        "title",
    ]
    rows = [
        (1, "plain", "a\rb\r\nc\nd"),
        (2, "ends in a return\r", None),
        (3, None, 'say "x"\r'),
    ]
    with open(tmp_path / "catalog.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, fieldnames, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(
            dict(zip(["movie_id", "title", "overview"], row)) for row in rows
        )
    catalog = read_catalog(spark, str(tmp_path / "catalog.csv"))
    assert catalog.columns == column_names(CATALOG_SCHEMA)
    assert_rows(catalog.select("movie_id", "title", "overview"), rows)


def test_table_can_be_overwritten_while_being_read(spark, tmp_path):
    path = str(tmp_path / "a table")
    storage.write_table(spark.range(3), path)
    first_version = storage.current_version(spark, path)
    storage.write_table(
        storage.read_table(spark, path).selectExpr("id + 10 AS id"), path
    )
    assert_rows(storage.read_table(spark, path), [(10,), (11,), (12,)])
    assert storage.superseded_versions(spark, path) == [first_version]


def test_failed_multi_table_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path / "tables")
    storage.write_tables({"rows": spark.range(1), "other": spark.range(1)}, path)
    with pytest.raises(PySparkException):
        storage.write_tables(
            {
                "rows": spark.range(5),
                "other": spark.range(1).selectExpr("id div 0 AS id"),
            },
            path,
        )
    assert_rows(storage.read_table(spark, path), [(0,)])


def test_only_committed_tables_are_reused(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(InterruptedError), storage.new_version(spark, path) as version:
        storage.write_part(spark.range(99), version)
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        storage.read_table(spark, path)
    assert storage.load_or_build(spark, path, lambda: spark.range(2)).count() == 2
    assert (
        storage.load_or_build(spark, path, lambda: pytest.fail("built again")).count()
        == 2
    )
