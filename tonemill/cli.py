"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tonemill.cluster import OUTPUT_DIR, session_builder
from tonemill.jobs import (
    baselines,
    datasets,
    experiments,
    fitting,
    ingestion,
    prediction,
    prepared,
    refitting,
)
from tonemill.jobs.compaction import compact_table
from tonemill.jobs.word_vectors import learn_from_delivery
from tonemill.models.activations import ACTIVATIONS, Activation
from tonemill.operators.features import SEQUENCE_LENGTH
from tonemill.operators.splits import SEED, SplitPlan
from tonemill.operators.vectors import DIMENSION
from tonemill.plans import inputs
from tonemill.plans.catalog import discover_queries
from tonemill.sources.outputs import Table
from tonemill.sources.posts import PostFiles
from tonemill.sources.vectors import VectorFiles
from tonemill.streaming import ingestion as streamed_ingestion
from tonemill.streaming.metrics import follow_metrics
from tonemill.streaming.scoring import hourly_sentiment, score_posts
from tonemill.streaming.sources import read_file_stream
from tonemill.streaming.vocabulary import maintain_vocabulary
from tonemill.training.recipes import QUICK_RECIPES, STUDY_RECIPES
from tonemill.training.word_vectors import VectorSettings

Parser = argparse.ArgumentParser
Options = argparse.Namespace

_PRESETS = {"study": STUDY_RECIPES, "quick": QUICK_RECIPES}


def _add_posts_options(parser: Parser) -> Callable[[Options], dict]:
    parser.add_argument(
        "--posts",
        required=True,
        help="Latin-1 CSV files, or a .parquet table of their lines",
    )
    parser.add_argument(
        "--test-posts",
        help="held-out posts; by default any file named test.csv among --posts",
    )
    parser.add_argument(
        "--header", action="store_true", help="discard the first record of each file"
    )
    parser.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    return lambda options: {
        "posts": PostFiles(
            options.posts, options.test_posts, options.header, options.multiline
        )
    }


def _add_vectors_options(
    parser: Parser, required: bool = True
) -> Callable[[Options], dict]:
    parser.add_argument(
        "--vectors",
        required=required,
        help="word vector files, or a .parquet table of their lines",
    )
    parser.add_argument(
        "--dimension", type=int, default=DIMENSION, help="the length of a word vector"
    )
    return lambda options: {
        "vectors": options.vectors and VectorFiles(options.vectors, options.dimension)
    }


def _add_split_options(parser: Parser) -> Callable[[Options], dict]:
    parser.add_argument(
        "--seed",
        type=int,
        default=SEED,
        help="fixes the split and all randomness in training",
    )
    parser.add_argument(
        "--val-rows",
        type=int,
        help="the size of the validation set; by default 8/33 of the corpus",
    )
    parser.add_argument(
        "--train-rows",
        type=int,
        help="the size of the training set; by default all other posts",
    )
    return lambda options: {
        "plan": SplitPlan(options.seed, options.val_rows, options.train_rows)
    }


def _add_stem_options(parser: Parser) -> Callable[[Options], dict]:
    parser.add_argument(
        "--no-stem", action="store_true", help="look tokens up as they are"
    )
    return lambda options: {"stem": not options.no_stem}


def _add_length_options(parser: Parser) -> Callable[[Options], dict]:
    parser.add_argument(
        "--sequence-length",
        type=int,
        default=SEQUENCE_LENGTH,
        help="tokens in a padded sequence",
    )
    return lambda options: {"sequence_length": options.sequence_length}


def _parse_activation(name: str) -> str | Activation:
    return name if name in ACTIVATIONS else _import_activation(name)


def _import_activation(name: str) -> Activation:
    try:
        return Activation.imported(name)
    except (ImportError, AttributeError) as exc:
        raise argparse.ArgumentTypeError(f"there is no function {name}: {exc}") from exc


def _add_recipes_options(
    parser: Parser, preset: str = "study"
) -> Callable[[Options], dict]:
    parser.add_argument(
        "--preset",
        choices=_PRESETS,
        default=preset,
        help="the recipe that the options below adjust",
    )
    parser.add_argument("--epochs", type=int)
    parser.add_argument("--batch-size", type=int)
    parser.add_argument("--learning-rate", type=float)
    parser.add_argument("--l2", type=float)
    parser.add_argument("--dropout", type=float)
    parser.add_argument("--workers", type=int, help="the tasks that train side by side")
    parser.add_argument(
        "--local-steps",
        type=int,
        help="the batches that a worker takes between averagings",
    )
    parser.add_argument(
        "--scale-rate",
        action="store_true",
        help="raise the learning rate to suit many workers",
    )
    parser.add_argument(
        "--hidden",
        type=int,
        nargs="+",
        help="the sizes of a perceptron's hidden layers",
    )
    parser.add_argument(
        "--activation",
        type=_parse_activation,
        help=f"{', '.join(ACTIVATIONS)} or module:function",
    )
    parser.add_argument(
        "--widths", type=int, nargs="+", help="the widths of convolutional filters"
    )
    parser.add_argument(
        "--filters", type=int, help="the number of filters of each width"
    )
    return lambda options: {
        "recipes": {
            name: recipe.adjusted(vars(options))
            for name, recipe in _PRESETS[options.preset].items()
        }
    }


def _add_recipe_options(
    parser: Parser, preset: str = "study", kinds: Sequence[str] = tuple(STUDY_RECIPES)
) -> Callable[[Options], dict]:
    parser.add_argument(
        "--kind", choices=kinds, default=kinds[0], help="the model to train"
    )
    get_recipes_kwargs = _add_recipes_options(parser, preset)
    return lambda options: {
        "recipe": get_recipes_kwargs(options)["recipes"][options.kind]
    }


def _add_settings_options(parser: Parser) -> Callable[[Options], dict]:
    get_recipe_kwargs = _add_recipe_options(parser, "quick")
    return lambda options: {"settings": get_recipe_kwargs(options)["recipe"].settings}


def _add_tables_options(
    parser: Parser, post_tables: Sequence[str] = ("posts",)
) -> Callable[[Options], dict]:
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with posts.parquet and word_vectors.parquet",
    )

    def read_tables(options: Options) -> dict:
        spark = SparkSession.active()
        post_dfs = {
            table: inputs.posts(spark, options.tables, table) for table in post_tables
        }
        return post_dfs | {"vectors": inputs.vectors(spark, options.tables)}

    return read_tables


def _make_option_group(
    name: str, passed_on: bool = True, **kwargs
) -> Callable[[Parser], Callable[[Options], dict]]:
    """Build a single-option group. If ``passed_on`` is true, the value is forwarded to the job unchanged."""

    def add_option(parser: Parser) -> Callable[[Options], dict]:
        parser.add_argument(f"--{name}", **kwargs)
        return lambda options: {name: getattr(options, name)} if passed_on else {}

    return add_option


def _add_saved_model_options(parser: Parser) -> Callable[[Options], dict]:
    parser.add_argument("--model", required=True, help="a saved model")
    parser.add_argument(
        "--model-activation",
        type=_import_activation,
        help="module:function, if the model needs one",
    )
    return lambda options: {
        "model": options.model,
        "activation": options.model_activation,
    }


def _add_model_options(parser: Parser) -> Callable[[Options], dict]:
    """Add options for a saved model and for optional word vectors that override those of an MLP."""
    get_model_kwargs = _add_saved_model_options(parser)
    get_vectors_kwargs = _add_vectors_options(parser, required=False)
    return lambda options: get_model_kwargs(options) | get_vectors_kwargs(options)


def _add_vector_settings_options(parser: Parser) -> Callable[[Options], dict]:
    help_texts = {
        "dimension": "the length of a word vector",
        "window": "the tokens on either side of one that are near it",
        "own_contexts": "how many of the commonest stems are contexts of their own",
        "shared_contexts": "how many contexts all other stems share",
        "seed": "fixes which stems share a context",
    }
    for name, help_text in help_texts.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=vars(VectorSettings)[name],
            help=help_text,
        )
    return lambda options: {
        "settings": VectorSettings(**{name: vars(options)[name] for name in help_texts})
    }


_FEATURE_OPTIONS = (
    _add_posts_options,
    _add_vectors_options,
    _add_split_options,
    _add_stem_options,
)
_ENCODING_OPTIONS = (_add_stem_options, _add_length_options)
_QUICK_RECIPE_OPTIONS = partial(_add_recipe_options, preset="quick")
_QUICK_PERCEPTRON = partial(_QUICK_RECIPE_OPTIONS, kinds=["mlp"])
_QUICK_TUNING = partial(_QUICK_RECIPE_OPTIONS, kinds=["cnn_finetune"])
_ALL_TABLES_OPTIONS = partial(_add_tables_options, post_tables=inputs.POST_TABLES)
_PREPARED_OPTION = _make_option_group(
    "prepared", required=True, help="the output folder of pool or encode"
)
_SEED_OPTION = _make_option_group(
    "seed", passed_on=False, type=int, default=SEED, help="fixes all randomness"
)
_FOLDS = _make_option_group("folds", type=int, default=5)
_STEPS = _make_option_group("steps", type=int, default=10)

# Maps each subcommand to its batch job and the option groups that supply the job's arguments.
_JOBS = {
    "ingest-posts": (ingestion.ingest_posts, _add_posts_options),
    "ingest-vectors": (ingestion.ingest_word_vectors, _add_vectors_options),
    "upsert-vectors": (ingestion.upsert_word_vectors, _add_vectors_options),
    "learn-vectors": (
        learn_from_delivery,
        _add_posts_options,
        _add_vector_settings_options,
    ),
    "audit": (ingestion.audit_delivery, _add_posts_options, _add_vectors_options),
    "split": (datasets.load_datasets, _add_posts_options, _add_split_options),
    "pool": (datasets.prepare_pooled_dataset, *_FEATURE_OPTIONS),
    "encode": (
        datasets.prepare_sequence_dataset,
        *_FEATURE_OPTIONS,
        _add_length_options,
    ),
    "train": (
        experiments.run_experiment,
        *_FEATURE_OPTIONS,
        _add_length_options,
        _add_recipe_options,
    ),
    "compare": (
        experiments.compare_models,
        *_FEATURE_OPTIONS,
        _add_length_options,
        _add_recipes_options,
    ),
    "predict": (prediction.predict_posts, _add_posts_options, _add_model_options),
    "evaluate": (prediction.evaluate_model, _add_posts_options, _add_model_options),
    "refit": (
        refitting.refit_model,
        _add_posts_options,
        _add_saved_model_options,
        _add_split_options,
        _add_settings_options,
    ),
    "fit-prepared": (
        prepared.fit_prepared,
        _PREPARED_OPTION,
        _SEED_OPTION,
        *_ENCODING_OPTIONS,
        _QUICK_RECIPE_OPTIONS,
    ),
    "score-prepared": (
        prepared.score_prepared,
        _PREPARED_OPTION,
        _add_saved_model_options,
    ),
    "fit": (
        fitting.fit_model,
        _ALL_TABLES_OPTIONS,
        _add_split_options,
        *_ENCODING_OPTIONS,
        _QUICK_RECIPE_OPTIONS,
    ),
    "baselines": (
        baselines.fit_baselines,
        _ALL_TABLES_OPTIONS,
        _add_split_options,
        *_ENCODING_OPTIONS,
    ),
    "tune-embeddings": (
        fitting.tune_embeddings,
        _add_tables_options,
        _add_split_options,
        *_ENCODING_OPTIONS,
        _QUICK_TUNING,
    ),
    "search": (
        fitting.search_activations,
        _add_tables_options,
        _add_split_options,
        _add_stem_options,
        _QUICK_PERCEPTRON,
    ),
    "compare-stemming": (
        fitting.compare_stemming,
        _add_tables_options,
        _add_split_options,
        _add_length_options,
        _QUICK_RECIPE_OPTIONS,
    ),
    "cross-validate": (
        fitting.cross_validate,
        _add_tables_options,
        _SEED_OPTION,
        _FOLDS,
        *_ENCODING_OPTIONS,
        _QUICK_RECIPE_OPTIONS,
    ),
    "refine": (
        fitting.refine_model,
        _add_tables_options,
        _add_saved_model_options,
        _STEPS,
    ),
    "compact": (
        compact_table,
        _make_option_group(
            "table", required=True, help="a table that a stream or job has written"
        ),
    ),
}

# Maps each subcommand to its streaming job and the input table that defines the source schema.
_STREAMS = {
    "stream-posts": (streamed_ingestion.ingest_posts, "post_lines"),
    "stream-vectors": (streamed_ingestion.upsert_vectors, "vector_lines"),
    "stream-vocabulary": (maintain_vocabulary, "posts"),
    "stream-scores": (score_posts, "posts"),
    "stream-hourly": (hourly_sentiment, "posts"),
    "stream-metrics": (follow_metrics, "score_log"),
}


def _add_job(parser: Parser, job: Callable[..., DataFrame], *groups: Callable) -> None:
    kwargs_getters = [group(parser) for group in groups]

    def run(spark: SparkSession, options: Options) -> DataFrame:
        job_kwargs = {
            name: value
            for get_kwargs in kwargs_getters
            for name, value in get_kwargs(options).items()
        }
        return job(spark, output=options.output, **job_kwargs)

    parser.set_defaults(run=run)


def _add_stream(parser: Parser, job: Callable, table: str) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help=f"a folder in which Parquet files of {table} arrive",
    )
    parser.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="by default a batch is bounded by its bytes"
    )
    get_model_kwargs = (
        _add_model_options(parser) if job in (score_posts, hourly_sentiment) else None
    )

    def run(spark: SparkSession, options: Options) -> None:
        job_args = [
            read_file_stream(spark, options.source, table, options.files_per_batch)
        ]
        if get_model_kwargs:
            scorer = prediction.load_scorer(
                spark, output=options.output, **get_model_kwargs(options)
            )
            job_args.append({"model": scorer} if job is score_posts else scorer)
        job(*job_args, options.output, options.interval).awaitTermination()

    parser.set_defaults(run=run)


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    if options.models:
        spark.conf.set(OUTPUT_DIR, options.models)
    result_df = discover_queries()[options.name](spark, options.tables)
    return (
        Table(spark, options.output).replace(result_df) if options.output else result_df
    )


def _get_help_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "").replace("%", "%%")


def _build_parser() -> Parser:
    parser = Parser(
        prog="tonemill",
        description="Sentiment classification of short posts on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for registry, add_command in ((_JOBS, _add_job), (_STREAMS, _add_stream)):
        for name, (job, *extra_args) in registry.items():
            subparser = subparsers.add_parser(name, help=_get_help_summary(job))
            subparser.add_argument(
                "--output", required=True, help="the folder for the job's tables"
            )
            add_command(subparser, job, *extra_args)

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(
        required=True, dest="name", metavar="name"
    )
    for name, query_func in discover_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=_get_help_summary(query_func)
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="the folder with posts.parquet and the other tables",
        )
        subparser.add_argument("--output", help="a table to write the result to")
        subparser.add_argument(
            "--models",
            help="a folder in which to keep the models and tables made on the way",
        )
    query_parser.set_defaults(run=_run_query)

    show_parser = subparsers.add_parser(
        "show", help="Print the first rows of a table that a job has written."
    )
    show_parser.add_argument("table")
    show_parser.set_defaults(
        run=lambda spark, options: Table(spark, options.table).read()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result. Cluster settings come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    result_df = options.run(session_builder().getOrCreate(), options)
    if result_df is not None:
        result_df.show(30, truncate=40)
