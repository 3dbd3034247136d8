"""Run the batch and streaming jobs from the command line.

Paths may point to any file system that Spark supports. Master, memory, credentials and ``spark.checkpoint.dir`` come
from the standard Spark configuration.
"""

from __future__ import annotations

import argparse
import logging
import math
import pkgutil
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.operators import classifier, imputation
from ratingsflow.operators.content.features import FEATURE_GROUPS
from ratingsflow.operators.content.personal import recommend_by_content
from ratingsflow.operators.content.requests import (
    answer_customer_requests,
    answer_title_requests,
)
from ratingsflow.operators.history import attach_recommendation_titles
from ratingsflow.operators.sampling import SEED, TRAIN_FRACTION
from ratingsflow.plans import maintenance, preparation, reports, retraining, training
from ratingsflow.queries.listing import discover_queries
from ratingsflow.runtime import create_small_df
from ratingsflow.sources import model_store, storage, tables
from ratingsflow.sources.catalog_csv import read_catalog
from ratingsflow.sources.delivery import RawDelivery, RawFiles, RawTables
from ratingsflow.streaming import ingest, serving, statistics
from ratingsflow.streaming.running import RunningJob, Sink, read_stream

_PREDICTORS = {
    "classifier": classifier.classifier_predictor,
    "centroid": imputation.centroid_predictor,
}


def _weight(text: str) -> tuple[str, float]:
    group, _, value = text.partition("=")
    if group not in FEATURE_GROUPS or not math.isfinite(float(value)):
        raise argparse.ArgumentTypeError(
            f"expected a finite weight for one of {', '.join(FEATURE_GROUPS)}"
        )
    return group, float(value)


OPTIONS: dict[str, dict] = {
    "raw": {"required": True, "help": "folder of the raw delivery"},
    "landed": {
        "action": "store_true",
        "help": "the delivery is Parquet tables of lines, not the original files",
    },
    "titles-file": {
        "default": RawFiles.titles_name,
        "help": "name of the title list in the raw folder",
    },
    "details-file": {
        "default": RawFiles.details_name,
        "help": "name of the details export in the raw folder",
    },
    "rating-files": {
        "default": RawFiles.ratings_name,
        "help": "pattern of the rating logs in the raw folder",
    },
    "catalog": {"required": True, "help": "the staged catalogue, as CSV or Parquet"},
    "ratings": {"required": True, "help": "Parquet table of the rating history"},
    "combined": {"required": True, "help": "the combined table"},
    "feed": {"required": True, "help": "Parquet files of rating events"},
    "updates": {"required": True, "help": "Parquet table of catalogue updates"},
    "lines": {"required": True, "help": "Parquet files of numbered rating log lines"},
    "requests": {"required": True, "help": "Parquet files of recommendation requests"},
    "model": {"required": True, "help": "location of the saved model"},
    "output": {"required": True, "help": "where the result is stored"},
    "name": {
        "required": True,
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "see list-queries",
    },
    "tables": {
        "required": True,
        "help": "folder that holds each input table as <name>.parquet",
    },
    "title": {"required": True, "help": "exact title of a movie"},
    "customer": {"required": True, "type": int, "help": "id of a customer"},
    "weights": {
        "required": True,
        "nargs": "+",
        "type": _weight,
        "metavar": "GROUP=WEIGHT",
        "help": "new weights",
    },
    "lists": {"help": "store the full lists here, besides showing a sample"},
    "stop-words": {
        "help": "Parquet table with a column 'word'; Spark's English list if left out"
    },
    "method": {
        "choices": list(_PREDICTORS),
        "default": "classifier",
        "help": "how genres are predicted",
    },
    "client": {
        "help": "ask a hosted language model instead, through this 'module:function' from prompt to reply"
    },
    "top": {"type": int, "default": 10, "help": "list length"},
    "seed": {
        "type": int,
        "default": SEED,
        "help": "seed of samples, splits and training",
    },
    "train-share": {
        "type": float,
        "default": TRAIN_FRACTION,
        "help": "share of the ratings that train",
    },
    "factor-counts": {
        "type": int,
        "nargs": "+",
        "default": [10, 20],
        "help": "factor counts to try",
    },
    "regularisations": {
        "type": float,
        "nargs": "+",
        "default": [0.05],
        "help": "regularisations to try",
    },
    "iteration-counts": {
        "type": int,
        "nargs": "+",
        "default": [10],
        "help": "iteration counts to try",
    },
    "load-saved": {
        "action": "store_true",
        "help": "serve from the saved model instead of training, if it is complete",
    },
    "rebuild": {
        "action": "store_true",
        "help": "ignore stored ratings and models, as for a new delivery",
    },
    "interval": {
        "help": "keep running with a batch at this interval, such as '30 seconds'; else catch up and end"
    },
    "files-per-batch": {"type": int, "help": "most input files in one micro-batch"},
}

_RAW_OPTIONS = "raw landed titles-file details-file rating-files"
_STREAM_OPTIONS = "output interval files-per-batch"
_GRID_OPTIONS = "factor-counts regularisations iteration-counts"


class Run:
    """The SparkSession, parsed arguments and input readers for one CLI invocation."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.builder.appName("ratingsflow").getOrCreate()

    def raw(self) -> RawDelivery:
        args = self.args
        if args.landed:
            return RawTables(self.spark, args.raw)
        return RawFiles(
            self.spark, args.raw, args.titles_file, args.details_file, args.rating_files
        )

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.args.catalog)

    def ratings(self) -> DataFrame:
        return storage.read_table(self.spark, self.args.ratings, tables.RATINGS_SCHEMA)

    def feed(self) -> DataFrame:
        return storage.read_table(self.spark, self.args.feed, tables.RATING_FEED_SCHEMA)

    def updates(self) -> DataFrame:
        return storage.read_table(
            self.spark, self.args.updates, tables.SCHEMAS["movie_updates"]
        )

    def stop_words(self) -> DataFrame | None:
        path = self.args.stop_words
        return (
            storage.read_table(self.spark, path, tables.STOP_WORDS_SCHEMA)
            if path
            else None
        )

    def stream(
        self, start_job: Callable[..., RunningJob], path: str, schema: str, *inputs
    ) -> None:
        source = read_stream(self.spark, path, schema, self.args.files_per_batch)
        start_job(
            source, *inputs, Sink(self.args.output, self.args.interval)
        ).result().show(truncate=False)


COMMANDS: dict[Callable[[Run], None], list[str]] = {}


def command(options: str) -> Callable:
    """Register the decorated function as a subcommand. ``options`` is a space-separated list of ``OPTIONS`` keys."""

    def register(handler: Callable[[Run], None]) -> Callable[[Run], None]:
        COMMANDS[handler] = options.split()
        return handler

    return register


@command(f"{_RAW_OPTIONS} output stop-words seed rebuild")
def run_all(ctx: Run) -> None:
    """Train both recommenders from raw files and save the models and recommendations, resuming if interrupted."""
    training.raw_to_recommendations(
        ctx.raw(), ctx.args.output, ctx.stop_words(), ctx.args.seed, ctx.args.rebuild
    )


@command(f"{_RAW_OPTIONS} output rebuild")
def prepare(ctx: Run) -> None:
    """Build the staged catalogue, the ratings table and the combined table from raw files."""
    preparation.prepare_data(ctx.raw(), ctx.args.output, ctx.args.rebuild)


@command(f"{_RAW_OPTIONS} output")
def clean_catalog(ctx: Run) -> None:
    """Match and clean titles and details to build the staged catalogue."""
    preparation.clean_catalog(ctx.raw(), ctx.args.output)


@command(f"{_RAW_OPTIONS} catalog output rebuild")
def ingest_ratings(ctx: Run) -> None:
    """Parse the rating logs and write the ratings of movies in the catalogue."""
    ingested = preparation.ingest_ratings(
        ctx.raw(), ctx.catalog(), ctx.args.output, ctx.args.rebuild
    )
    ingested.kept_per_file.orderBy("file_name").show(truncate=False)


@command(f"{_RAW_OPTIONS} output")
def audit_log(ctx: Run) -> None:
    """Count rating log lines by status and quarantine the invalid ones."""
    preparation.audit_rating_log(ctx.raw().rating_lines(), ctx.args.output).groupBy(
        "status"
    ).sum("line_count").show()


@command("ratings catalog output")
def combine(ctx: Run) -> None:
    """Join the ratings with the catalogue to build the combined table."""
    preparation.build_combined_table(ctx.ratings(), ctx.catalog(), ctx.args.output)


@command("catalog output method client stop-words")
def fill_genres(ctx: Run) -> None:
    """Impute missing genres from the overviews and write the catalogue."""
    if ctx.args.client:
        predictor = imputation.language_model_predictor(
            pkgutil.resolve_name(ctx.args.client)
        )
    else:
        predictor = _PREDICTORS[ctx.args.method](ctx.stop_words())
    storage.write_table(
        imputation.impute_labels(ctx.catalog(), predictor), ctx.args.output
    )


@command("catalog output")
def catalog_report(ctx: Run) -> None:
    """Write the catalogue's data profile and chart tables."""
    reports.write_catalog_report(ctx.catalog(), ctx.args.output)["column_profile"].show(
        truncate=False
    )


@command("ratings catalog output")
def rating_report(ctx: Run) -> None:
    """Write rating statistics by time, customer, movie and genre."""
    reports.write_rating_report(ctx.ratings(), ctx.catalog(), ctx.args.output)[
        "rating_summary_statistics"
    ].show()


@command(f"combined model load-saved lists train-share seed {_GRID_OPTIONS}")
def collaborative(ctx: Run) -> None:
    """Tune and save the factor model, or load it, and recommend titles to customers."""
    args = ctx.args
    param_grid = {
        name: getattr(args, name) for name in _GRID_OPTIONS.replace("-", "_").split()
    }
    model = training.train_collaborative(
        ctx.spark,
        args.combined,
        args.model,
        args.train_share,
        args.seed,
        args.load_saved,
        **param_grid,
    )
    combined = training.read_combined(ctx.spark, args.combined)
    training.collaborative_sample(model, combined, seed=args.seed).show(
        25, truncate=False
    )
    if args.lists:
        storage.write_table(training.collaborative_lists(model, combined), args.lists)


@command("combined model load-saved lists stop-words seed")
def content(ctx: Run) -> None:
    """Train and save the content model, or load it, and list similar titles."""
    args = ctx.args
    model = training.train_content(
        ctx.spark,
        args.combined,
        args.model,
        ctx.stop_words(),
        args.seed,
        args.load_saved,
    )
    training.content_sample(model, args.seed).show(truncate=False)
    if args.lists:
        storage.write_table(
            training.titled_neighbours(model, model.neighbours), args.lists
        )


@command("ratings feed model")
def retrain(ctx: Run) -> None:
    """Retrain the factor model with the feed merged in, and promote it only if it outperforms the saved model."""
    retraining.retrain_collaborative(ctx.ratings(), ctx.feed(), ctx.args.model).show()


@command("model title top")
def similar(ctx: Run) -> None:
    """Show the movies most similar to a title, with the similarity per feature group."""
    request = create_small_df(
        ctx.spark,
        [(1, ctx.args.title, ctx.args.top)],
        "request_id bigint, title string, top_n int",
    )
    results = answer_title_requests(
        model_store.load_content_model(ctx.spark, ctx.args.model), request
    )
    results.drop("request_id").orderBy("rank").show(ctx.args.top, truncate=False)


@command("model ratings output top")
def recommend(ctx: Run) -> None:
    """Write content-based recommendations of unseen movies for every customer."""
    model = model_store.load_content_model(ctx.spark, ctx.args.model)
    recommendations = recommend_by_content(model, ctx.ratings(), ctx.args.top)
    storage.write_table(
        attach_recommendation_titles(recommendations, model.movies), ctx.args.output
    )


@command("model ratings customer top")
def recommend_to(ctx: Run) -> None:
    """Show content-based recommendations of unseen movies for one customer."""
    schema = "request_id bigint, customer_id bigint, top_n int"
    request = create_small_df(ctx.spark, [(1, ctx.args.customer, ctx.args.top)], schema)
    model = model_store.load_content_model(ctx.spark, ctx.args.model)
    results = answer_customer_requests(model, ctx.ratings(), request)
    results.drop("request_id").orderBy("rank").show(ctx.args.top, truncate=False)


@command("model weights")
def reweight(ctx: Run) -> None:
    """Update the feature weights of the saved content model and refresh its nearest neighbours."""
    retraining.reweight_saved_model(
        ctx.spark, ctx.args.model, dict(ctx.args.weights), ctx.args.model
    )


@command("model updates")
def add_movies(ctx: Run) -> None:
    """Add new movies to the saved content model without refitting."""
    training.add_new_movies(ctx.updates(), ctx.args.model)


@command("ratings feed output")
def upsert_ratings(ctx: Run) -> None:
    """Upsert rating events into the current ratings table."""
    maintenance.upsert_ratings(ctx.ratings(), ctx.feed(), ctx.args.output)


@command("catalog updates output")
def upsert_catalog(ctx: Run) -> None:
    """Upsert new and changed movies into the stored catalogue."""
    maintenance.upsert_catalog(ctx.catalog(), ctx.updates(), ctx.args.output)


@command("ratings catalog feed updates combined")
def refresh_combined(ctx: Run) -> None:
    """Apply rating events and catalogue changes to the stored combined table."""
    maintenance.refresh_combined_table(
        ctx.ratings(), ctx.catalog(), ctx.feed(), ctx.updates(), ctx.args.combined
    )


@command("name tables output")
def query(ctx: Run) -> None:
    """Run a named query on a directory of tables and write the result."""
    result = discover_queries()[ctx.args.name](ctx.spark, ctx.args.tables)
    storage.write_table(result, ctx.args.output).show()


@command("")
def list_queries(_: Run) -> None:
    """List the named queries and their descriptions."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {query_fn.__doc__}")


@command("output")
def superseded(ctx: Run) -> None:
    """List the old versions of a stored table or model, for a retention policy to remove."""
    for version_dir in storage.superseded_versions(ctx.spark, ctx.args.output):
        print(version_dir)


@command(f"lines {_STREAM_OPTIONS}")
def stream_log(ctx: Run) -> None:
    """Parse rating log lines as they arrive."""
    ctx.stream(ingest.parse_log_lines, ctx.args.lines, tables.RATING_LOG_SCHEMA)


@command(f"feed {_STREAM_OPTIONS}")
def stream_ingest(ctx: Run) -> None:
    """Validate and deduplicate the rating feed."""
    ctx.stream(ingest.ingest_feed, ctx.args.feed, tables.RATING_FEED_SCHEMA)


@command(f"feed {_STREAM_OPTIONS}")
def stream_latest(ctx: Run) -> None:
    """Track the latest rating per customer and movie."""
    ctx.stream(ingest.track_latest_ratings, ctx.args.feed, tables.RATING_FEED_SCHEMA)


@command(f"feed {_STREAM_OPTIONS}")
def stream_daily(ctx: Run) -> None:
    """Track live rating counts per day and star value."""
    ctx.stream(statistics.track_daily_counts, ctx.args.feed, tables.RATING_FEED_SCHEMA)


@command(f"feed ratings {_STREAM_OPTIONS}")
def stream_movies(ctx: Run) -> None:
    """Track the rating count and mean rating per movie."""
    ctx.stream(
        statistics.track_movie_statistics,
        ctx.args.feed,
        tables.RATING_FEED_SCHEMA,
        ctx.ratings(),
    )


@command(f"feed catalog {_STREAM_OPTIONS}")
def stream_genres(ctx: Run) -> None:
    """Track live rating statistics per genre."""
    ctx.stream(
        statistics.track_genre_statistics,
        ctx.args.feed,
        tables.RATING_FEED_SCHEMA,
        ctx.catalog(),
    )


@command(f"feed model {_STREAM_OPTIONS}")
def stream_error(ctx: Run) -> None:
    """Monitor the daily prediction error of the saved factor model."""
    model = model_store.load_factor_model(ctx.spark, ctx.args.model)
    ctx.stream(
        statistics.track_model_error, ctx.args.feed, tables.RATING_FEED_SCHEMA, model
    )


@command(f"feed model ratings {_STREAM_OPTIONS}")
def stream_recommendations(ctx: Run) -> None:
    """Refresh a customer's content-based recommendations whenever they rate a movie."""
    model = model_store.load_content_model(ctx.spark, ctx.args.model)
    ctx.stream(
        serving.refresh_recommendations,
        ctx.args.feed,
        tables.RATING_FEED_SCHEMA,
        model,
        ctx.ratings(),
    )


@command(f"requests model ratings {_STREAM_OPTIONS}")
def stream_requests(ctx: Run) -> None:
    """Serve recommendation requests from the saved content model."""
    model = model_store.load_content_model(ctx.spark, ctx.args.model)
    ctx.stream(
        serving.serve_requests,
        ctx.args.requests,
        tables.REQUESTS_SCHEMA,
        model,
        ctx.ratings(),
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratingsflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratingsflow").setLevel(logging.INFO)
    args.action(Run(args))
