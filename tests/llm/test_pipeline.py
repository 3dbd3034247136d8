import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text
from tests.llm.test_toxicity import generate_toxic_text

TOXIC, COPY, NEAR_COPY, LEAK, FOOTER = range(1_000, 1_005)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    question = generate_text("question", 15)
    texts = {
        doc_id: (
            generate_text(doc_id, 200, 500)
            if doc_id % 5
            else generate_toxic_text(doc_id, 200)
        )
        for doc_id in range(150)
    }
    texts[1] = f"{generate_text(1, 4_000, 500)}\nall rights reserved"
    texts |= {
        TOXIC: generate_toxic_text(TOXIC, 300),
        COPY: texts[2].replace(" ", "\t"),
        NEAR_COPY: generate_text(1, 4_001, 500),
        LEAK: f"{generate_text(LEAK, 100)} {question}",
        FOOTER: f"{generate_text(FOOTER, 100)}\nAll Rights Reserved",
    }
    rows = [
        (doc_id, text, "en", "small" if doc_id % 3 == 0 else "large")
        for doc_id, text in texts.items()
    ]
    make_corpus(spark, rows + make_edge_case_rows(2_000)).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = pd.DataFrame(
        {"doc_id": range(150), "quality": 1, "toxic": [1, 0, 0, 0, 0] * 30}
    )
    labels.to_parquet(path / "labels.parquet")
    pd.DataFrame({"item_id": [1], "text": [question]}).to_parquet(
        path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_affects_only_targeted_documents(spark, folder, monkeypatch):
    outputs = []
    original_stage = corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda docs: outputs.append(original_stage(docs)) or outputs[-1],
    )
    corpus_pipeline.run(spark, folder)
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert all(output.dtypes == input_df.dtypes for output in outputs)

    snapshots = [
        docs.where("doc_id < 2000").toPandas() for docs in (input_df, *outputs)
    ]
    removed_ids = [
        set(before.doc_id) - set(after.doc_id)
        for before, after in zip(snapshots, snapshots[1:5])
    ]
    assert removed_ids == [{TOXIC, *range(0, 150, 5)}, set(), {COPY, NEAR_COPY}, {LEAK}]
    trimmed_doc = snapshots[4].set_index("doc_id").loc[FOOTER]
    assert (trimmed_doc.text, trimmed_doc.n_chars) == (
        generate_text(FOOTER, 100),
        len(generate_text(FOOTER, 100)),
    )
    sampling_rates = (
        snapshots[5].source.value_counts() / snapshots[4].source.value_counts()
    )
    assert sampling_rates["large"] < 0.9 and sampling_rates["small"] > 1.3


def test_every_stage_handles_empty_input(spark, folder):
    assert all(
        stage_fn(spark, make_corpus(spark, []), folder).isEmpty()
        for _, stage_fn in corpus_pipeline.STAGES
    )
