"""Helpers for building small synthetic test corpora."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    row text_hash right_id node leader count word term position line lines key owner number dropped score rate slot
    bucket first window shingle label size held_out n_copies n_tokens domain vector block _salt
""".split()


def generate_text(seed, num_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows(first_id):
    """Return rows with null, empty, blank, non-ASCII and very long texts, null and duplicate IDs, and a duplicate row."""
    duplicate_row = (first_id + 6, generate_text("twice", 90))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\r\x0b\x0c "),
        (first_id + 3, "Ärger İÉ 日本語 😀 \x00 K ſ   end"),
        (first_id + 4, generate_text("long", 250_000)),
        (first_id + 5, "x" * 5_000),
        duplicate_row,
        duplicate_row,
        (first_id + 7, generate_text("one of two", 40)),
        (first_id + 7, generate_text("two of two", 40)),
        (None, generate_text("unnumbered", 40)),
        (None, None),
    ]


def make_corpus(spark, rows, num_partitions=3):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add all ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, *[None] * (4 - len(row)), len(row[1] or "")) for row in rows]
    df = spark.createDataFrame(padded_rows, SCHEMA).repartition(num_partitions)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).checkpoint()
