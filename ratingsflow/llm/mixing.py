"""Resampling a corpus so that its domains and sources get target shares of the tokens, with built-in functions only.

A document belongs to every domain in proportion to its posterior, and to its one source. Its rate is how often it is
expected to appear. The rates minimise the squared gaps between expected and target tokens, each divided by what the
group has, by projected gradient descent from a uniform rate. A step joins the sources' gaps to a narrow table and
aggregates it. The sources stay in a table, however many there are; only the totals of the domains are collected.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    substr,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ratingsflow.llm.corpus import ROW_KEY, join_on_row_key, packed
from ratingsflow.llm.domains import DomainClassifier
from ratingsflow.operators.joins import fits_broadcast, join_skewed
from ratingsflow.runtime import create_small_df, stage

logger = logging.getLogger(__name__)

# A document's shares add up to one over the domains and one over the sources, so any step below 1 converges.
_STEP_SIZE = 0.75
_STEPS_PER_CHECKPOINT = 8
_SOURCES_PER_TASK = 100_000
_RANDOM_BITS = 53
_COPIES_PER_BLOCK = 10_000

# A fit is still closing in while a step moves the totals by more than this share of the largest miss.
_MIN_IMPROVEMENT = 0.05


@dataclass(frozen=True)
class MixingTargets:
    """The wanted mix, with ``tokens`` in all: by default as many as the input has.

    Weights are relative, and a group without tokens is ignored. Beside named domains or sources, the unnamed ones,
    such as a null source, keep their natural share. Rates have no ceiling unless ``max_rate`` sets one, so a small
    source is repeated as often as its target takes. Fitting ends when every group is within the share ``tolerance`` of
    its target. If the totals come to rest short of that, as when ``max_rate`` or other targets rule one out, the fit
    ends with a warning, and ``mixing_report`` shows each group's miss.

    ``sources`` may also be a table of ``source, weight``, in which the weights of a repeated source add up.
    """

    domains: Mapping[str, float] = field(default_factory=dict)
    sources: Mapping[str, float] | DataFrame = field(default_factory=dict)
    tokens: float | None = None
    max_rate: float | None = None
    tolerance: float = 2e-4

    def __post_init__(self):
        listed = {} if isinstance(self.sources, DataFrame) else self.sources
        amounts = [
            *self.domains.values(),
            *listed.values(),
            self.tokens or 0,
            self.max_rate or 0,
        ]
        if (
            not all(0 <= amount < float("inf") for amount in amounts)
            or self.tolerance <= 0
        ):
            raise ValueError(
                "Weights, tokens and rates must be finite and not negative, and the tolerance positive."
            )


def equal_source_weights(docs: DataFrame) -> DataFrame:
    """Every ``source``, each with the same ``weight``."""
    return (
        docs.select(col("source").cast("string"))
        .dropna()
        .distinct()
        .withColumn("weight", lit(1.0))
    )


def build_mixing_plan(
    docs: DataFrame, classifier: DomainClassifier, targets: MixingTargets, seed: int = 0
) -> DataFrame:
    """``doc_id, source, n_tokens``, the likeliest ``domain``, ``posteriors``, ``rate`` and ``n_copies`` of every row.

    ``n_copies`` is the rate, rounded up or down by a seeded hash of the row, so repeated rows fare alike. A text
    without tokens has the rate 0.
    """
    names = _literal_array(classifier.domains)
    posteriors = col("posteriors")
    rows = _sample_copy_counts(docs, classifier, targets, seed).withColumn(
        "repeat", explode(sequence(lit(1), "n_rows"))
    )
    likeliest = element_at(
        names, array_position(posteriors, array_max(posteriors)).cast("int")
    )
    return rows.select(
        "doc_id",
        "source",
        "n_tokens",
        likeliest.alias("domain"),
        "posteriors",
        "rate",
        "n_copies",
    )


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, targets: MixingTargets, seed: int = 0
) -> DataFrame:
    """Every row, with all its columns, as many times as ``mixing_plan`` says."""
    drawn = (
        _sample_copy_counts(docs, classifier, targets, seed)
        .where(col("n_copies") > 0)
        .select(*ROW_KEY, "n_copies")
    )
    chosen = join_on_row_key(packed(docs, "source"), drawn, "inner")
    # Copies are made in blocks, so that no array grows with the rate.
    remaining = explode(sequence("n_copies", lit(1), lit(-_COPIES_PER_BLOCK))).alias(
        "remaining"
    )
    copies = explode(sequence(lit(1), least("remaining", lit(_COPIES_PER_BLOCK))))
    return chosen.select("row", remaining).select("row", copies).select("row.*")


def build_mixing_report(
    docs: DataFrame, classifier: DomainClassifier, targets: MixingTargets
) -> DataFrame:
    """The ``kind`` and ``name`` of each domain and source, and its ``supply``, ``target`` and ``achieved`` tokens.

    Achieved tokens are those that the rates lead to expect. The target is null for a kind that has no weights.
    """
    return _fit_rates_with_report(
        stage(classifier.memberships(docs)), classifier.domains, targets
    )[1]


def _sample_copy_counts(
    docs: DataFrame, classifier: DomainClassifier, targets: MixingTargets, seed: int
) -> DataFrame:
    rated = fit_rates(stage(classifier.memberships(docs)), classifier.domains, targets)
    uniform = shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY), 64 - _RANDOM_BITS) / (
        1 << _RANDOM_BITS
    )
    return rated.withColumn("n_copies", floor(col("rate") + uniform))


def fit_rates(
    members: DataFrame, domains: list[str], targets: MixingTargets
) -> DataFrame:
    """Add the ``rate`` to rows with ``source, n_rows, n_tokens`` and ``posteriors`` over ``domains``."""
    return _fit_rates_with_report(members, domains, targets)[0]


def _fit_rates_with_report(
    members: DataFrame, domains: list[str], targets: MixingTargets
) -> tuple[DataFrame, DataFrame]:
    """The rows with their rates, and the report on the groups."""
    stored = members.withColumns({"slot": _source_join_key(), "rate": lit(1.0)})
    natural = stage(_aggregate_expected_tokens(stored, ["slot"], len(domains)))
    by_domain = [zeroifnull(F.sum(f"domain_{at}")) for at in range(len(domains))]
    *supply, source_count = natural.agg(*by_domain, count("*")).first()
    available = sum(supply)
    if not available:
        sources = natural.withColumns(
            {"supply": col("tokens"), "target": lit(None).cast("double")}
        )
        return members.withColumn("rate", lit(0.0)), _build_report(
            [(name, 0.0, None, 0.0) for name in domains], sources
        )

    budget = available if targets.tokens is None else targets.tokens
    wanted = [
        None if share is None else share * budget
        for share in _allocate_target_shares(domains, supply, targets.domains)
    ]
    ceiling = math.inf if targets.max_rate is None else targets.max_rate
    start = float(min(budget / available, ceiling))
    tasks = math.ceil(source_count / _SOURCES_PER_TASK)
    sources = _compute_source_targets(natural, targets.sources, budget).withColumn(
        "tokens", start * col("supply")
    )
    sources = stage(sources.repartition(tasks))
    few = fits_broadcast(
        sources.withColumns(
            {f"gap_{number}": lit(0.0) for number in range(_STEPS_PER_CHECKPOINT)}
        )
    )
    stored, totals = stored.withColumn("rate", lit(start)), [
        start * amount for amount in supply
    ]
    steps, moved, missed = [], math.inf, math.inf
    while missed > targets.tolerance and moved > min(
        targets.tolerance, _MIN_IMPROVEMENT * missed
    ):
        # A source carries its gaps of all steps since the rates were stored, so one join serves them all.
        gap = zeroifnull(try_divide(col("tokens") - col("target"), "supply")).alias(
            f"gap_{len(steps)}"
        )
        earlier = [f"gap_{number}" for number in range(len(steps))]
        lookup = sources.select(
            "slot", "supply", "target", col("tokens").alias("before"), *earlier, gap
        )
        steps.append([_relative_error(*group) for group in zip(totals, wanted, supply)])
        joined = (
            stored.join(broadcast(lookup), "slot")
            if few
            else join_skewed(stored, lookup, "slot")
        )
        rated = joined.withColumn("rate", _apply_rate_updates(steps, ceiling))
        if len(steps) == _STEPS_PER_CHECKPOINT:
            rated = stage(rated)
            stored, steps = rated.select(stored.columns), []
        summed = _aggregate_expected_tokens(
            rated, lookup.columns, len(domains)
        ).coalesce(tasks)
        before = totals
        distances = _source_distance("before"), _source_distance("target")
        sources, (*totals, moved, missed) = _stage_and_aggregate(
            summed, *by_domain, *distances
        )
        moved = max(moved, _domain_distance(totals, before, wanted, supply))
        missed = max(missed, _domain_distance(totals, wanted, wanted, supply))
    if missed > targets.tolerance:
        logger.warning(
            "The mix misses a target by %.2f%%; mixing_report lists every group.",
            100 * missed,
        )
    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    return rated.select(*members.columns, rate.alias("rate")), _build_report(
        zip(domains, supply, wanted, totals), sources
    )


def _stage_and_aggregate(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Stage a frame, and take aggregates of it in the same pass."""
    seen = Observation()
    names = [f"value_{at}" for at in range(len(aggregates))]
    staged = stage(
        frame.observe(
            seen, *(value.alias(name) for value, name in zip(aggregates, names))
        )
    )
    values = seen.get
    return staged, [values[name] for name in names]


def _build_report(domains: Iterable[tuple], sources: DataFrame) -> DataFrame:
    """``domains`` has the name, supply, target and total of each."""
    schema = "kind string, name string, supply double, target double, achieved double"
    name = when(col("slot") != "", substr("slot", lit(2)))
    by_source = sources.select(lit("source"), name, "supply", "target", "tokens")
    return create_small_df(
        sources.sparkSession, [("domain", *group) for group in domains], schema
    ).union(by_source)


def _source_join_key() -> Column:
    """A join key for the source, under which the null source matches too."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _aggregate_expected_tokens(
    rated: DataFrame, keys: list[str], domains: int
) -> DataFrame:
    """The expected ``tokens`` of each source, and its part in each domain."""
    tokens = col("rate") * col("n_tokens") * col("n_rows")
    parts = [
        F.sum(tokens * col("posteriors")[at]).alias(f"domain_{at}")
        for at in range(domains)
    ]
    return rated.groupBy(*keys).agg(F.sum(tokens).alias("tokens"), *parts)


def _compute_source_targets(
    natural: DataFrame, weights: Mapping[str, float] | DataFrame, budget: float
) -> DataFrame:
    """The ``slot``, ``supply`` and ``target`` of every source, by the rule of ``_shares``."""
    weight = col("weight").cast("double")
    supply = col("tokens")
    no_target = lit(None).cast("double")
    if not isinstance(weights, DataFrame):
        if not weights:
            return natural.select(
                "slot", supply.alias("supply"), no_target.alias("target")
            )
        listed = [(name, float(weight)) for name, weight in weights.items()]
        weights = create_small_df(
            natural.sparkSession, listed, "source string, weight double"
        )
    if not weights.where(
        weight.isNull() | (weight < 0) | (weight >= math.inf)
    ).isEmpty():
        raise ValueError("Weights must be finite and not negative.")
    table = natural.join(
        weights.groupBy(_source_join_key().alias("slot")).agg(
            F.sum(weight).alias("weight")
        ),
        "slot",
        "left",
    )
    named = weight.isNotNull() & (supply > 0)
    amounts = when(named, supply), when(~named, supply), when(named, weight)
    room, rest, total = table.agg(
        *(zeroifnull(F.sum(amount)) for amount in amounts)
    ).first()
    share = when(named, room * weight / (total or 1)).otherwise(supply) / (
        (room + rest if total else rest) or 1
    )
    target = share * budget if room else no_target
    return table.select("slot", supply.alias("supply"), target.alias("target"))


def _apply_rate_updates(steps: list[list[float]], max_rate: float) -> Column:
    """The rate after some steps, given the gaps of the domains at each."""
    rate = col("rate")
    for number, gaps in enumerate(steps):
        slope = sum(col("posteriors")[at] * gap for at, gap in enumerate(gaps)) + col(
            f"gap_{number}"
        )
        rate = least(greatest(rate - _STEP_SIZE * slope, lit(0.0)), lit(max_rate))
    return rate


def _relative_error(total: float, target: float | None, supply: float) -> float:
    return (total - target) / supply if supply and target is not None else 0.0


def _source_distance(other: str) -> Column:
    """How far any source's tokens are from ``other``, as a share of its target or, without one, of its supply."""
    scale = when(col("target") > 0, col("target")).otherwise(col("supply"))
    return zeroifnull(F.max(try_divide(F.abs(col("tokens") - col(other)), scale)))


def _domain_distance(
    totals: list[float], others: list, wanted: list, supply: list[float]
) -> float:
    """``_source_distance`` for the domains."""
    groups = zip(
        totals, others, (target or amount for target, amount in zip(wanted, supply))
    )
    return max(
        (
            abs(total - other) / scale
            for total, other, scale in groups
            if scale and other is not None
        ),
        default=0,
    )


def _allocate_target_shares(
    names: list, supply: list[float], weights: Mapping[str, float]
) -> list[float | None]:
    """Named groups divide among them what the others leave. If none is named, there are no targets."""
    natural = {name: amount / sum(supply) for name, amount in zip(names, supply)}
    named = {name: weight for name, weight in weights.items() if natural.get(name)}
    if not named:
        return [None] * len(names)
    room = sum(natural[name] for name in named)
    total = sum(named.values())
    shares = [
        room * named[name] / (total or 1) if name in named else natural[name]
        for name in names
    ]
    return [share / (sum(shares) or 1) for share in shares]


def _literal_array(values: list) -> Column:
    return array(*map(lit, values))
