import random

import numpy as np
import pytest

from ratingsflow import settings
from ratingsflow.llm.domains import DomainClassifier
from ratingsflow.llm.mixing import (
    MixingTargets,
    equal_source_weights,
    mix_documents,
    build_mixing_plan,
    build_mixing_report,
)
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows


def generate_domain_text(seed, **word_counts):
    rng = random.Random(seed)
    return " ".join(
        f"{domain}{rng.randrange(40)}"
        for domain, count in word_counts.items()
        for _ in range(count)
    )


@pytest.fixture(scope="module")
def rows():
    domains = ["web"] * 7 + ["code"] * 2 + ["math"] * 2
    sources = ["big"] * 4 + ["mid"] * 2 + ["small"]
    single_domain_rows = [
        (
            n,
            generate_domain_text(n, **{domains[n % 11]: 20 + n % 30}),
            domains[n % 11],
            sources[n % 7],
        )
        for n in range(3_000)
    ]
    return single_domain_rows + [
        (-n, generate_domain_text(n, code=30, math=30), None, "mid")
        for n in range(1, 101)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return make_corpus(spark, rows)


@pytest.fixture(scope="module")
def classifier(docs):
    return DomainClassifier.fit(
        docs, docs.selectExpr("doc_id", "lang AS domain"), sample_rows=1_000
    )


def domain_totals(plan, weight_col="rate"):
    return (plan[weight_col] * plan.n_tokens) @ np.vstack(plan.posteriors)


def test_expected_and_sampled_tokens_meet_domain_and_source_targets(docs, classifier):
    targets = MixingTargets(
        {"code": 3, "math": 3, "web": 4, "absent": 9},
        equal_source_weights(docs),
        tokens=60_000,
    )
    plan = build_mixing_plan(docs, classifier, targets).toPandas()
    np.testing.assert_allclose(
        domain_totals(plan), [18_000, 18_000, 24_000], rtol=0.003
    )
    np.testing.assert_allclose(
        (plan.rate * plan.n_tokens).groupby(plan.source).sum(), 20_000, rtol=0.003
    )
    np.testing.assert_allclose(
        domain_totals(plan, "n_copies"), [18_000, 18_000, 24_000], rtol=0.08
    )
    assert plan.rate.between(0, 4).all() and (abs(plan.n_copies - plan.rate) < 1).all()
    assert 0.3 < np.vstack(plan.posteriors[plan.doc_id < 0])[:, :2].min(axis=1).mean()


@pytest.mark.parametrize(
    "broadcast_bytes",
    [settings.BROADCAST_BYTES.default, 0],
    ids=["broadcast", "salted"],
)
def test_high_cardinality_sources_get_equal_shares(
    spark, classifier, configured, broadcast_bytes
):
    rows = [
        (n, generate_domain_text(n, web=10 + n % 30), None, f"host{n}")
        for n in range(2_500)
    ]
    rows += [
        (-n, generate_domain_text(n, web=20), None, "hot" if n % 10 else None)
        for n in range(1, 501)
    ]
    docs = make_corpus(spark, rows)
    with configured({settings.BROADCAST_BYTES: broadcast_bytes}):
        plan = build_mixing_plan(
            docs, classifier, MixingTargets(sources=equal_source_weights(docs))
        ).toPandas()
    source_totals = (plan.rate * plan.n_tokens).groupby(plan.source).sum()
    assert (len(plan), len(source_totals)) == (3_000, 2_501)
    np.testing.assert_allclose(
        source_totals, plan.n_tokens[plan.source.notna()].sum() / 2_501, rtol=0.001
    )
    np.testing.assert_allclose(plan.rate[plan.source.isna()], 1)


def test_infeasible_target_is_capped_at_max_rate(docs, classifier):
    plan = build_mixing_plan(
        docs, classifier, MixingTargets({"code": 1, "math": 0, "web": 0}, max_rate=2)
    ).toPandas()
    assert plan[plan.doc_id >= 0].groupby("domain").rate.mean().round(2).to_dict() == {
        "code": 2,
        "math": 0,
        "web": 0,
    }


def test_tiny_source_is_upsampled_to_target_share(spark, classifier, caplog):
    docs = make_corpus(
        spark,
        [
            (1, generate_domain_text(1, web=49_999), None, "big"),
            (2, generate_domain_text(2, web=1), None, "tiny"),
        ],
    )
    mixed_df = mix_documents(
        docs, classifier, MixingTargets(sources=equal_source_weights(docs))
    )
    assert mixed_df.where("source = 'tiny'").count() == pytest.approx(25_000, rel=0.001)
    assert "misses a target" not in caplog.text


def test_missed_targets_are_logged_and_reported(spark, classifier, caplog):
    rows = [
        (1, generate_domain_text(1, web=95), None, "big"),
        (2, generate_domain_text(2, web=5), None, ""),
        (3, generate_domain_text(3, web=7), None, None),
    ]
    report = collect_rows(
        build_mixing_report(
            make_corpus(spark, rows),
            classifier,
            MixingTargets(sources={"big": 1, "": 1}, max_rate=4),
        )
    )
    expected = [("big", 95.0, 50.0, 50.0), ("", 5.0, 50.0, 20.0), (None, 7.0, 7.0, 7.0)]
    assert_rows(
        [row[1:] for row in report if row[0] == "source"], expected, tolerance=0.01
    )
    assert sum(row[-1] for row in report if row[0] == "domain") == pytest.approx(
        77, rel=0.001
    )
    assert "misses a target by 60.00%" in caplog.text


def test_unweighted_groups_keep_original_share(docs, classifier):
    plan = (
        build_mixing_plan(docs, classifier, MixingTargets({"code": 1, "web": 1}))
        .toPandas()
        .assign(one=1)
    )
    (code_tokens, math_tokens, web_tokens), input_totals = domain_totals(
        plan
    ), domain_totals(plan, "one")
    np.testing.assert_allclose(
        [code_tokens, math_tokens], [web_tokens, input_totals[1]], rtol=0.003
    )


def test_mix_matches_plan_for_edge_case_rows_regardless_of_partitioning(
    spark, rows, classifier
):
    rows, targets = rows[:300] + make_edge_case_rows(5_000), MixingTargets(
        {"code": 1, "web": 1}, {"big": 1, "small": 1}
    )
    plan = build_mixing_plan(make_corpus(spark, rows, 2), classifier, targets).collect()
    expected_token_counts = [
        (row[0], len((row[1] or "").encode().split())) for row in rows
    ]
    assert_rows([(row.doc_id, row.n_tokens) for row in plan], expected_token_counts)
    assert all(row.n_copies == 0 for row in plan if not row.n_tokens)
    mixed_df = mix_documents(make_corpus(spark, rows, 7), classifier, targets)
    expected_rows = [
        (row.doc_id, "n_copies") for row in plan for _ in range(row.n_copies)
    ]
    assert_rows(mixed_df.select("doc_id", "n_copies"), expected_rows)


def test_handles_missing_labels_and_empty_corpus(spark, classifier):
    docs = make_corpus(spark, [(1, "a b c", None, "x"), (2, "d", None, "y")])
    untrained_classifier = DomainClassifier.fit(
        docs, docs.selectExpr("doc_id", "lang AS domain")
    )
    plan = build_mixing_plan(
        docs, untrained_classifier, MixingTargets(sources={"x": 1, "y": 1})
    ).select("doc_id", "domain", "rate")
    assert_rows(plan, [(1, "unknown", 2 / 3), (2, "unknown", 2.0)], tolerance=0.002)
    assert (
        collect_rows(
            build_mixing_plan(
                make_corpus(spark, []), classifier, MixingTargets({"web": 1})
            )
        )
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixingTargets({"web": -1})


@pytest.mark.parametrize("weight", [-1.0, float("nan")])
def test_rejects_invalid_weights_in_dataframe(spark, docs, classifier, weight):
    weights_df = spark.createDataFrame(
        [("big", weight)], "source string, weight double"
    )
    with pytest.raises(ValueError):
        build_mixing_plan(docs, classifier, MixingTargets(sources=weights_df))
