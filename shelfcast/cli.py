"""Command-line interface: ``python -m shelfcast JOB ...``. Each job is a function registered with its options."""

import argparse
import datetime
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import FEATURE_COLS, FOREST, KNOWN_FUTURE_COLS
from shelfcast.jobs import (
    backtest,
    configure,
    cycle,
    extract,
    forecast,
    ingest,
    prepare,
    promote,
    publish,
    score,
    tune,
)
from shelfcast.jobs.preparations import PREPARATIONS, Panels, backtest_with_preparations
from shelfcast.jobs.reproduce import reproduce_experiment
from shelfcast.jobs.rollback import roll_back
from shelfcast.models.catalog import ModelCatalog
from shelfcast.operators.corrections import accepted_rows
from shelfcast.operators.runs import METRICS
from shelfcast.operators.scope import Scope
from shelfcast.operators.tasks import get_task_folds, build_task_grid
from shelfcast.session import build_session, materialize, short_lived_stages
from shelfcast.sources import config_files
from shelfcast.sources.schemas import TABLES
from shelfcast.sources.snapshots import PanelArchive
from shelfcast.sources.warehouse import Database, Source, Warehouse
from shelfcast.streaming import orders, sales, tracking
from shelfcast.streaming.batches import watch_folder

DATABASE_PREFIX = "database:"

OPTIONS = {
    "source": {
        "required": True,
        "help": f"folder of the source tables, or {DATABASE_PREFIX}NAME in the catalog",
    },
    "data": {"required": True, "help": "folder of the tables to read"},
    "work": {"required": True, "help": "folder of the tables that the jobs write"},
    "target": {"required": True, "help": "folder to write to"},
    "save-to": {
        "help": "new folder for the whole result as Parquet (default: show its first rows)"
    },
    "landing": {"required": True, "help": "folder in which new Parquet files arrive"},
    "csv": {"required": True, "help": "CSV file with a header, or a folder of them"},
    "plan": {
        "help": "JSON, JSON Lines or YAML file (default: the source's experiment_plan)"
    },
    "config": {
        "help": "JSON, JSON Lines or YAML file (default: series_config in --work, else in --source)"
    },
    "experiment": {"required": True, "help": "name under which the runs are logged"},
    "run": {
        "help": "use only the model of this run, given by its id or as runs:/ID/model"
    },
    "cutoff": {
        "required": True,
        "type": datetime.date.fromisoformat,
        "help": "first day left out of the panel",
    },
    "since": {
        "required": True,
        "type": datetime.date.fromisoformat,
        "help": "first day to take",
    },
    "interval": {
        "help": "how often to look for files, such as '10 minutes' (default: take what is there and end)"
    },
    "model-types": {
        "nargs": "+",
        "default": [FOREST],
        "help": "the model types of newly configured series",
    },
    "catalog": {
        "type": pkgutil.resolve_name,
        "help": "your own ModelCatalog, as module:name",
    },
    "preparations": {
        "type": pkgutil.resolve_name,
        "default": {},
        "help": "your preparations by name, as module:name",
    },
    "alias": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "TYPE"),
        "help": "a second name for a model type",
    },
    "metric": {
        "choices": sorted(METRICS),
        "default": "mape",
        "help": "the error by which runs are compared",
    },
    "fill": {
        "choices": ["series", "table"],
        "default": "series",
        "help": "along what gaps are filled",
    },
    "keep-edits": {
        "action": "store_true",
        "help": "add new items to the present configuration",
    },
    "archive": {"action": "store_true", "help": "also keep the panel as a version"},
    "resume": {
        "action": "store_true",
        "help": "skip every task that has a finished run",
    },
    "tuned": {
        "action": "store_true",
        "help": "give each series' forest the settings that tune has found",
    },
    "published": {
        "action": "store_true",
        "help": "use the models that were published to --work",
    },
    "finished-only": {
        "action": "store_true",
        "help": "ignore failed and unfinished runs",
    },
    "strict": {"action": "store_true", "help": "stop on malformed text"},
    "name": {"required": True, "choices": sorted(extract.EXTRACTS)},
    "query": {
        "required": True,
        "help": "a query of shelfcast.plans, such as exploration.sales_gap_spells",
    },
    "table": {"required": True, "choices": sorted(TABLES), "metavar": "TABLE"},
    "customers": {"required": True, "nargs": "+"},
    "stores": {"required": True, "nargs": "+"},
}


@dataclass(frozen=True)
class JobContext:
    """Parsed arguments for a job invocation, with accessors for the tables and settings they reference."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def source(self) -> Source:
        if self.args.source.startswith(DATABASE_PREFIX):
            return Database(self.spark, self.args.source.removeprefix(DATABASE_PREFIX))
        return Warehouse(self.spark, self.args.source)

    @property
    def work(self) -> Warehouse:
        return Warehouse(self.spark, self.args.work)

    @property
    def plan(self) -> DataFrame:
        if self.args.plan:
            return config_files.read_plan(self.spark, self.args.plan)
        return self.source.read("experiment_plan")

    @property
    def config(self) -> DataFrame:
        if self.args.config:
            return config_files.read_series_config(self.spark, self.args.config)
        return (
            self.work if self.work.table("series_config").exists() else self.source
        ).read("series_config")

    @property
    def current_models(self) -> DataFrame:
        return score.current_stored_models(
            self.work.read("model_registry"), self.work.read("model_store")
        )

    @property
    def panels(self) -> Panels:
        return Panels(self.source, Scope.of_plan(self.plan))

    def catalog(self, features: Sequence[str] = FEATURE_COLS) -> ModelCatalog:
        catalog = self.args.catalog or ModelCatalog.standard(features)
        for alias, model_type in self.args.alias or ():
            catalog = catalog.with_alias(alias, model_type)
        return catalog

    def arriving(self, table_name: str) -> DataFrame:
        return watch_folder(self.spark, self.args.landing, table_name)


Job = Callable[[JobContext], None]
JOBS: dict[str, tuple[Job, list[str]]] = {}


def job(name: str, options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand. Its docstring is the help text, and ``?`` marks an option as optional."""

    def register(func: Job) -> Job:
        JOBS[name] = func, options.split()
        return func

    return register


@job("cycle", "source plan experiment cutoff work model-types catalog alias")
def _cycle(call: JobContext) -> None:
    """Configure, prepare, backtest, promote, publish and score."""
    experiment = call.args.experiment
    cutoff = call.args.cutoff
    model_types = call.args.model_types
    cycle.run_cycle(
        call.source,
        call.plan,
        experiment,
        cutoff,
        call.work,
        model_types,
        call.catalog(),
    ).show()


@job("configure", "source plan work model-types config keep-edits")
def _configure(call: JobContext) -> None:
    """Write the series configuration from the item master."""
    if call.args.keep_edits:
        configure.refresh_config(
            call.source, call.plan, call.config, call.work, call.args.model_types
        )
    else:
        configure.configure_series(
            call.source, call.plan, call.work, call.args.model_types
        )


@job("prepare", "source plan cutoff work fill archive")
def _prepare(call: JobContext) -> None:
    """Write the training panel."""
    prepare.prepare_panel(
        call.source, call.plan, call.args.cutoff, call.work, call.args.fill
    )
    if call.args.archive:
        PanelArchive(call.work).commit(call.work.table("panel"))


@job("import-panel", "csv work archive")
def _import_panel(call: JobContext) -> None:
    """Import the training panel from CSV."""
    prepare.import_panel(call.args.csv, call.work)
    if call.args.archive:
        PanelArchive(call.work).commit(call.work.table("panel"))


@job("backtest", "source plan config experiment work catalog alias resume tuned")
def _backtest(call: JobContext) -> None:
    """Fit, score and log every planned task on the saved panel."""
    tasks_df = build_task_grid(call.plan, call.config)
    catalog = call.catalog()
    if call.args.tuned:
        tasks_df, catalog = tune.with_tuned_forests(
            tasks_df, catalog, call.work.read("forest_settings")
        )
    experiment = backtest.Experiment.on_saved_panel(call.args.experiment, call.work)
    (experiment.resume if call.args.resume else experiment.run)(
        tasks_df, catalog
    ).groupBy("status").count().show()


@job("backtest-prepared", "source plan config experiment cutoff work preparations")
def _backtest_prepared(call: JobContext) -> None:
    """Apply each series' configured preparation and backtest it with all resulting features."""
    tasks_df = build_task_grid(call.plan, call.config)
    preparations = {**PREPARATIONS, **call.args.preparations}
    args = call.args
    runs_df = backtest_with_preparations(
        args.experiment,
        call.panels,
        tasks_df,
        call.config,
        args.cutoff,
        call.work,
        preparations,
    )
    runs_df.groupBy("preparation", "status").count().show(truncate=False)


@job("reproduce", "experiment work catalog alias")
def _reproduce(call: JobContext) -> None:
    """Refit an experiment's runs on both their logged panel snapshot and the latest one."""
    results_df = reproduce_experiment(call.args.experiment, call.work, call.catalog())
    results_df.groupBy("problem", "data_changed").count().show(truncate=False)


@job("tune", "source plan config experiment work")
def _tune(call: JobContext) -> None:
    """Tune random forest hyperparameters for each planned series on the saved panel."""
    folds_df = materialize(
        get_task_folds(build_task_grid(call.plan, call.config), FOREST)
    )
    tune.tune_forests(call.args.experiment, folds_df, call.work).filter(
        "is_best"
    ).groupBy(tune.SHAPE).count().show()


@job("promote", "experiment work finished-only metric")
def _promote(call: JobContext) -> None:
    """Register an experiment's models that are the first for their series or outperform the current version."""
    report_df = promote.promote_experiment(
        call.args.experiment, call.work, call.args.finished_only, call.args.metric
    )
    report_df.groupBy("status").count().show(truncate=False)


@job("publish", "work target")
def _publish(call: JobContext) -> None:
    """Copy the current models to the target directory."""
    publish.publish_current_models(call.work, Warehouse(call.spark, call.args.target))


@job("roll-back", "source since work")
def _roll_back(call: JobContext) -> None:
    """Roll back models whose current version is unusable or performs worse on recent sales."""
    roll_back(
        call.source, call.work.read("model_store"), call.args.since, call.work
    ).groupBy("status").count().show()


@job("score", "work run published source? plan config cutoff? preparations")
def _score(call: JobContext) -> None:
    """Score the saved panel with the current models, or score --source using each model's training preparation."""
    if call.args.run:
        models_df = score.load_model(call.args.run, call.work)
    elif call.args.published:
        models_df = publish.newest_published(call.work.read("published_models"))
    else:
        models_df = call.current_models
    if not call.args.source:
        _, panel = PanelArchive(call.work).working_or_latest(call.work.table("panel"))
        score.score_saved_panel(panel, models_df, call.work.table("predictions"))
        return
    config_df = (
        None if models_df.filter("preparation IS NULL").isEmpty() else call.config
    )
    preparations = {**PREPARATIONS, **call.args.preparations}
    score.score_with_preparations(
        call.panels,
        models_df,
        call.work.table("predictions"),
        call.args.cutoff,
        config_df,
        preparations,
    )


@job("forecast", "source plan config cutoff work catalog alias")
def _forecast(call: JobContext) -> None:
    """Forecast from the cutoff date onward with each series' best model type."""
    catalog = call.catalog(KNOWN_FUTURE_COLS)
    forecast.forecast_best_ahead(
        call.source, call.plan, call.config, call.args.cutoff, call.work, catalog
    )


@job("extract", "source name customers stores target")
def _extract(call: JobContext) -> None:
    """Save a source query's result for the given customers and stores."""
    query_args = {"customers": call.args.customers, "stores": call.args.stores}
    extract.save_extract(call.source, call.args.name, query_args, call.args.target)


@job("count-orders", "source plan since work")
def _count_orders(call: JobContext) -> None:
    """Count order lines per day and SKU."""
    call.work.table("order_counts").replace(
        extract.count_orders(call.source, call.plan, call.args.since).counts
    )


@job("correct-sales", "source work strict")
def _correct_sales(call: JobContext) -> None:
    """Validate the sales extract and merge it into a copy of the daily sales."""
    parsed_df = ingest.validate_extract(
        call.source.read("sales_extract"), call.work, call.args.strict
    )
    ingest.upsert_sales(
        accepted_rows(parsed_df), call.work.copy_from(call.source, "daily_sales")
    )


@job("refresh", "source plan work archive")
def _refresh(call: JobContext) -> None:
    """Prepare again the series whose sales correct-sales has changed."""
    prepare.refresh_panel(
        call.source, call.plan, call.work.read("accepted_sales"), call.work
    )
    if call.args.archive:
        PanelArchive(call.work).commit(call.work.table("panel"))


@job("report", "query data save-to")
def _report(call: JobContext) -> None:
    """Run a predefined query."""
    result_df = pkgutil.resolve_name(f"shelfcast.plans.{call.args.query}")(
        call.spark, call.args.data
    )
    if call.args.save_to:
        result_df.write.parquet(call.args.save_to)
    else:
        result_df.show(truncate=40)


@job("compact", "work table")
def _compact(call: JobContext) -> None:
    """Compact a table's commits into a single commit."""
    call.work.table(call.args.table).compact()


@job("stream-orders", "landing source plan since work interval")
def _stream_orders(call: JobContext) -> None:
    """Keep the order counts up to date as order lines arrive."""
    order_lines_df = call.arriving("order_items")
    scope = Scope.of_plan(call.plan)
    orders.count_order_lines(
        order_lines_df, scope, call.args.since, call.work, call.args.interval
    ).awaitTermination()


@job("stream-new-series", "landing source plan config work interval")
def _stream_new_series(call: JobContext) -> None:
    """Configure new products as their order lines arrive."""
    order_lines_df = call.arriving("order_items")
    scope = Scope.of_plan(call.plan)
    orders.configure_new_series(
        order_lines_df, call.config, scope, call.work, call.args.interval
    ).awaitTermination()


@job("stream-corrections", "landing source work interval")
def _stream_corrections(call: JobContext) -> None:
    """Merge sales corrections into a copy of the daily sales as they arrive."""
    warehouse = call.work.copy_from(call.source, "daily_sales")
    sales.merge_corrections(
        call.arriving("sales_extract"), warehouse, call.args.interval
    ).awaitTermination()


@job("stream-panel", "landing source plan cutoff work interval")
def _stream_panel(call: JobContext) -> None:
    """Keep the training panel up to date as daily sales arrive."""
    sales_df = call.arriving("daily_sales")
    calendar_df = call.source.read("promo_calendar")
    scope = Scope.of_plan(call.plan)
    sales.maintain_panel(
        sales_df, calendar_df, scope, call.args.cutoff, call.work, call.args.interval
    ).awaitTermination()


@job("stream-errors", "landing source cutoff work interval")
def _stream_errors(call: JobContext) -> None:
    """Score daily sales with the current models as they arrive."""
    sales_df = call.arriving("daily_sales")
    calendar_df = call.source.read("promo_calendar")
    models_df = call.current_models
    sales.track_errors(
        sales_df,
        calendar_df,
        models_df,
        call.args.cutoff,
        call.work,
        call.args.interval,
    ).awaitTermination()


@job("stream-challengers", "landing work interval")
def _stream_challengers(call: JobContext) -> None:
    """Keep each series' challenger up to date as logged runs arrive."""
    tracking.track_challengers(
        call.arriving("run_log"), call.work, call.args.interval
    ).awaitTermination()


@job("stream-publish", "landing work target interval")
def _stream_publish(call: JobContext) -> None:
    """Copy models to the target directory as their registered versions arrive."""
    versions_df = call.arriving("model_registry")
    target = Warehouse(call.spark, call.args.target)
    tracking.publish_versions(
        versions_df, call.work, target, call.args.interval
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand forecasting on Apache Spark"
    )
    job_parsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (func, options) in JOBS.items():
        job_parser = job_parsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        job_parser.set_defaults(job=func)
        for option in options:
            overrides = {"required": False} if option.endswith("?") else {}
            job_parser.add_argument(
                f"--{option.rstrip('?')}", **OPTIONS[option.rstrip("?")] | overrides
            )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session()
    with short_lived_stages(spark):
        args.job(JobContext(spark, args))
