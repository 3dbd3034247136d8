import math
import random
import string

import pytest
from pyspark.sql.functions import input_file_name

from ratingsflow.llm.line_dedup import dedupe_lines, drop_repeated_lines
from ratingsflow.llm.line_index import LINE_HASH_COLUMNS, LineIndex
from tests.comparison import assert_rows, collect_rows
from tests.llm.brute_force import ascii_lower
from tests.llm.corpora import make_corpus, make_edge_case_rows

LINES = [
    *(f"shared line {number}" for number in range(60)),
    *("123456789", "1234567890", "ééééééééé", "😀" * 10, "", "  "),
    *("Mixed Case Line", " mixed case LINE\t\r", "\u00a0shared line 1"),
    *("Écrit à la MAIN", "écrit à la main", "Écrit à la main"),
]


def brute_force_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(string.whitespace))

    ranked_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    min_rank_by_line = {
        normalize(line): rank
        for _, rank, lines in sorted(ranked_docs, key=lambda row: -row[1])
        for line in lines
    }
    for doc_id, rank, lines in ranked_docs:
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_rank_by_line[normalize(line)] == rank
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [
        (i * 7 - 50, "\n".join(rng.choices(LINES, k=rng.randrange(1, 9))))
        for i in range(80)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup_matches_brute_force(spark, rows, batches):
    large_doc = (2_000, "\n".join(f"shared line {number}" for number in range(60_000)))
    rows = [
        *rows,
        *make_edge_case_rows(1_000),
        large_doc,
        (None, LINES[0]),
        rows[0],
        rows[50],
    ]
    assert_rows(
        dedupe_lines(make_corpus(spark, rows), batches=batches),
        list(brute_force_line_dedup(rows)),
    )


def test_incremental_batches_resume_from_persisted_index_and_replay_idempotently(
    spark, rows, tmp_path
):
    def process_batch(batch_id):
        docs = make_corpus(spark, rows[16 * batch_id : 16 * batch_id + 16])
        return collect_rows(
            dedupe_lines(
                docs,
                batches=1,
                index=LineIndex(spark, str(tmp_path)),
                first_batch=batch_id,
            )
        )

    results = [process_batch(batch_id) for batch_id in range(5)]
    assert_rows(sum(results, []), list(brute_force_line_dedup(rows)))
    assert_rows(process_batch(1), results[1])

    index = LineIndex(spark, str(tmp_path))
    assert [run[:3] for run in index.runs()] == [(0, 3, 2), (4, 4, 0)]
    assert len(index.superseded()) == 6 and not spark.catalog.listTables(
        pattern="line_run_*"
    )
    run_pdf = (
        spark.read.parquet(index.runs()[0].path)
        .withColumn("file", input_file_name())
        .toPandas()
    )
    assert (
        run_pdf.groupby("file").hash_high.is_monotonic_increasing.all()
        and not run_pdf.duplicated(LINE_HASH_COLUMNS).any()
    )


def test_sort_merge_join_does_not_shuffle_index_run(spark):
    owners_df = spark.range(100).selectExpr(
        "id * 3 AS hash_high", "id * 5 AS hash_low", "id AS owner"
    )
    joined_df = owners_df.join(
        LineIndex(spark).add(0, owners_df).hint("merge"), LINE_HASH_COLUMNS, "anti"
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_drop_repeated_lines_preserves_rows_schema_and_null_texts(spark):
    line = "a long first line"
    docs = make_corpus(spark, [(1, line), (2, f"short\n{line}"), (3, None), (4, line)])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(1, "a long first line"), (2, "short"), (3, None), (4, "")]
    assert_rows(
        deduped_df.select("doc_id", "text", "lines"),
        [(*row, "lines") for row in expected],
    )


def test_handles_empty_input(spark):
    assert dedupe_lines(make_corpus(spark, [])).collect() == []
