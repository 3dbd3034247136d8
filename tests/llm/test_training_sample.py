from pyspark.sql.functions import col

from ratingsflow.llm.training_sample import draw_stratified_sample, select_text_sizes
from tests.llm.corpora import make_corpus, generate_text


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id % 150, 20),
            "rare" if doc_id % 50 == 0 else "common",
        )
        for doc_id in range(600)
    ]
    first, second = (
        draw_stratified_sample(
            docs,
            select_text_sizes(docs, col("lang").alias("label")),
            max_rows=100,
            max_bytes=4_000,
        )
        for docs in (make_corpus(spark, rows, 2), make_corpus(spark, rows, 7))
    )
    assert first.texts == second.texts and len(set(first.texts)) == len(first.texts)
    assert 2_000 < sum(map(len, first.texts)) <= 4_000
    assert (first.labels, list(first.totals), first.classes.sum()) == (
        ["common", "rare"],
        [147, 3],
        3,
    )
