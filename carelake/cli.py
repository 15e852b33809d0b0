"""The jobs as commands for a scheduler: ``python -m carelake <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs import (
    code_list,
    layout,
    maintenance,
    onboarding,
    predictions,
    snapshots,
    spine_refresh,
    tracking,
    training,
    warehouse,
)
from carelake.jobs.checks import run_checks
from carelake.jobs.daily import DailyRefresh
from carelake.jobs.ingest import OUTPUT_MODES, ingest
from carelake.ml.classifier import DEFAULT_BOOSTING, BoostingParams, GapClassifier
from carelake.operators.history import month_starts
from carelake.operators.quality import MART_CHECKS, STAGING_CHECKS
from carelake.operators.worklist import PATIENTS_PER_RUN
from carelake.plans.catalog import QUERIES
from carelake.session import build_session
from carelake.settings import RunSettings, utc_now
from carelake.sources.bundle_files import BUNDLE_FORMATS, read_bundles
from carelake.sources.csv_files import read_patient_ids
from carelake.sources.lake import Lake
from carelake.sources.tables import read_parquet
from carelake.streaming.catalog import STREAMS, compact_tables

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_SUITES = {
    "staging": STAGING_CHECKS,
    "marts": MART_CHECKS,
    "all": STAGING_CHECKS + MART_CHECKS,
}
_MAX_DISPLAY_ROWS = 40


def _build_run_settings(args: Arguments) -> RunSettings:
    options = {
        "lookback_months": args.lookback_months,
        "gap_days": dict(args.gap_days),
        "chronic_subcodes": args.chronic_subcodes,
        "count_deduplicated": args.count_deduplicated,
        "tiers_need_a_visit": args.tiers_need_a_visit,
    }
    if args.run_date:
        return RunSettings.for_date(args.run_date, **options)
    return RunSettings(utc_now(), **options)


def _build_boosting_params(args: Arguments) -> BoostingParams:
    return BoostingParams(trees=args.trees, max_fit_rows=args.max_fit_rows)


def _show_report(report: DataFrame) -> None:
    report.show(_MAX_DISPLAY_ROWS, truncate=60)


def _init(spark: SparkSession, args: Arguments) -> None:
    """Create a lake, empty or on top of existing Parquet tables."""
    layout.initialize(Lake(spark, args.lake), args.data)


def _load_codes(spark: SparkSession, args: Arguments) -> None:
    """Replace the chronic code list with that of a CSV file."""
    with Lake(spark, args.lake).transaction() as transaction:
        code_list.load_chronic_codes(transaction, args.csv)


def _worklist(spark: SparkSession, args: Arguments) -> None:
    """Write the ids of the patients whose records are due for a refresh."""
    lake = Lake(spark, args.lake)
    now = _build_run_settings(args).run_time
    with lake.transaction() as transaction:
        maintenance.write_worklist(transaction, now, args.max_patients)
    print(lake.location(maintenance.worklist_name(now)))


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load bundles into the raw tables or export them as JSON."""
    with Lake(spark, args.lake).transaction() as transaction:
        report = ingest(
            transaction,
            read_bundles(spark, args.bundles, args.bundle_format),
            _build_run_settings(args).run_time,
            patient_ids=(
                read_patient_ids(spark, args.patient_ids) if args.patient_ids else None
            ),
            output=args.output,
            date_from=args.date_from,
            date_to=args.date_to,
            dry_run=args.dry_run,
        )
    _show_report(report)


def _build(spark: SparkSession, args: Arguments) -> None:
    """Build staging views, intermediate tables and marts, or only some of them."""
    lake = Lake(spark, args.lake)
    _show_report(
        warehouse.build_warehouse(
            lake, _build_run_settings(args), args.models, args.prefix
        )
    )


def _onboard(spark: SparkSession, args: Arguments) -> None:
    """Add resource types to the warehouse, filled from bundles."""
    lake = Lake(spark, args.lake)
    bundles = read_bundles(spark, args.bundles, args.bundle_format)
    _show_report(
        onboarding.onboard(
            lake, bundles, args.types, _build_run_settings(args), args.prefix
        )
    )


def _refresh_spine(spark: SparkSession, args: Arguments) -> None:
    """Apply the day's later loads to the stored spine."""
    lake = Lake(spark, args.lake)
    settings = _build_run_settings(args)
    with lake.transaction() as transaction:
        spine = spine_refresh.refresh_spine(transaction, settings)
    warehouse.register_models(lake, settings, args.prefix)
    _show_report(spine.groupBy("change").count())


def _snapshots(spark: SparkSession, args: Arguments) -> None:
    """Backfill the gap history, by default for the last thirteen month starts."""
    settings = _build_run_settings(args)
    with Lake(spark, args.lake).transaction() as transaction:
        models = warehouse.stored_models(transaction, settings)
        dates = args.dates or month_starts(settings.as_of)
        snapshots.write_gap_snapshots(transaction, models, dates)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Shrink the raw fact tables to the latest version of each resource."""
    with Lake(spark, args.lake).transaction() as transaction:
        maintenance.compact_raw_tables(transaction)


def _compact_small_folders(spark: SparkSession, args: Arguments) -> None:
    """Merge the small folders that loads and streams leave behind."""
    compact_tables(Lake(spark, args.lake))


def _check(spark: SparkSession, args: Arguments) -> int:
    """Run the data checks and store the failures; exits with 1 if there are any."""
    with Lake(spark, args.lake).transaction() as transaction:
        models = warehouse.stored_models(transaction, _build_run_settings(args))
        report = run_checks(transaction, models, _SUITES[args.suite])
    _show_report(report.results.orderBy("passed", "model", "column_name"))
    return 0 if report.passed else 1


def _train(spark: SparkSession, args: Arguments) -> int:
    """Train and publish the gap-closure classifier; exits with 1 if an outcome never occurs."""
    training_df = training.read_training_rows(spark, args.outcomes, args.outcome_format)
    with Lake(spark, args.lake).transaction() as transaction:
        run = training.train_and_score(
            transaction,
            training_df,
            _build_run_settings(args),
            _build_boosting_params(args),
            args.cross_validate,
        )
    _show_report(run.metrics)
    if run.record is not None:
        _show_report(run.record)
    return 1 if run.classifier.missing_labels else 0


def _score(spark: SparkSession, args: Arguments) -> int:
    """Score the gap mart into the score table; exits with 1 if the classifier is of no use."""
    lake = Lake(spark, args.lake)
    settings = _build_run_settings(args)
    model_path = lake.location(
        training.classifier_name(args.trained_on or settings.as_of)
    )
    classifier = GapClassifier.load(spark, model_path)
    if classifier.missing_labels:
        log.error(
            "Nothing is scored: training lacked the label %s", classifier.missing_labels
        )
        return 1
    with lake.transaction() as transaction:
        models = warehouse.stored_models(transaction, settings)
        training.score_current_gaps(transaction, models, classifier)
    return 0


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the run date's predictions into the score table."""
    lake = Lake(spark, args.lake)
    run_date = _build_run_settings(args).as_of
    if args.drops:
        folder = predictions.landing_folder(args.drops, run_date)
    else:
        folder = lake.location(predictions.export_name(run_date))
    predictions_df = predictions.read_predictions(spark, folder)
    with lake.transaction() as transaction:
        merged_df = predictions.merge_predictions(transaction, predictions_df, run_date)
    _show_report(merged_df.groupBy("action").count())


def _track(spark: SparkSession, args: Arguments) -> int:
    """Validate, enrich and write product events; exits with 1 if strict mode refuses a batch."""
    lake = Lake(spark, args.lake)
    events = read_parquet(spark, args.events, "product_events")
    if not args.strict:
        with lake.transaction() as transaction:
            tracking.track_events(
                transaction, events, _build_run_settings(args).run_time
            )
        return 0
    try:
        tracking.track_events_strictly(lake, events, _build_run_settings(args).run_time)
    except tracking.BatchesRejectedError as exc:
        log.error("%s. See %s", exc, tracking.BATCH_VALIDATION_RESULTS)
        return 1
    return 0


def _daily(spark: SparkSession, args: Arguments) -> int:
    """Run or resume the daily refresh; exits with 1 if failed checks stop it."""
    report = DailyRefresh(
        Lake(spark, args.lake),
        read_bundles(spark, args.bundles, args.bundle_format),
        training.read_training_rows(spark, args.outcomes, args.outcome_format),
        _build_run_settings(args),
        args.waive_checks,
        _build_boosting_params(args),
        args.prefix,
        args.max_patients,
    ).run()
    _show_report(report)
    return 0 if report.filter("status = 'failed'").isEmpty() else 1


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the files that land in a folder."""
    lake = Lake(spark, args.lake)
    STREAMS[args.name].start(
        lake,
        args.landing,
        _build_run_settings(args),
        args.interval,
        args.files_per_batch,
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    query = QUERIES[args.name]
    needs_settings = "settings" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, _build_run_settings(args))
        if needs_settings
        else query(spark, args.data)
    )
    if args.to:
        result.write.parquet(args.to)
    else:
        _show_report(result)


def _parse_day_limit(text: str) -> tuple[str, int]:
    condition_type, days = text.split("=")
    return condition_type, int(days)


def _build_run_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--run-date",
        type=date.fromisoformat,
        help="run as of noon on this day (default: now)",
    )
    add("--lookback-months", type=int, default=RunSettings.lookback_months)
    add(
        "--gap-days",
        type=_parse_day_limit,
        action="append",
        default=[],
        metavar="TYPE=DAYS",
    )
    add(
        "--chronic-subcodes",
        action="store_true",
        help="let a chronic code cover its subcodes",
    )
    add(
        "--count-deduplicated",
        action="store_true",
        help="count copies of a diagnosis once",
    )
    add(
        "--tiers-need-a-visit",
        action="store_true",
        help="never rank non-users as heavy users",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    run = _build_run_options_parser()
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    lake, catalog, bundles, outcomes, worklist = parent_parsers
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    catalog.add_argument(
        "--prefix", default=warehouse.DEFAULT_PREFIX, help="of the namespaces"
    )
    bundles.add_argument(
        "--bundles", required=True, help="path of the delivered bundles"
    )
    bundles.add_argument("--bundle-format", choices=BUNDLE_FORMATS, default="parquet")
    outcomes.add_argument(
        "--outcomes", required=True, help="path or table of labelled gaps"
    )
    outcomes.add_argument(
        "--outcome-format", choices=training.OUTCOME_FORMATS, default="parquet"
    )
    outcomes.add_argument("--trees", type=int, default=DEFAULT_BOOSTING.trees)
    outcomes.add_argument(
        "--max-fit-rows", type=int, default=DEFAULT_BOOSTING.max_fit_rows
    )
    worklist.add_argument(
        "--max-patients", type=int, default=PATIENTS_PER_RUN, help="to refresh"
    )

    parser = argparse.ArgumentParser(prog="carelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser, **kwargs
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, parents=parents, **kwargs
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_arg = add_command("init", _init, lake)
    add_arg("--data", help="folder of <table>.parquet to start from")

    add_arg = add_command("load-codes", _load_codes, lake)
    add_arg(
        "--csv",
        required=True,
        help="with icd10_code, condition_name and condition_category",
    )

    add_command("worklist", _worklist, lake, worklist, run)

    add_arg = add_command("ingest", _ingest, lake, bundles, run)
    add_arg(
        "--patient-ids", help="CSV file with a patient_id column (default: all bundles)"
    )
    add_arg("--output", choices=OUTPUT_MODES, default="tables")
    add_arg("--date-from", type=date.fromisoformat)
    add_arg("--date-to", type=date.fromisoformat)
    add_arg("--dry-run", action="store_true")

    add_arg = add_command("build", _build, lake, catalog, run)
    add_arg(
        "--models",
        "--layers",
        nargs="+",
        default=warehouse.LAYERS,
        help="or their tags",
    )

    add_arg = add_command("onboard", _onboard, lake, bundles, catalog, run)
    add_arg("types", nargs="+", help="resource types, such as Procedure")

    add_command("refresh-spine", _refresh_spine, lake, catalog, run)

    add_arg = add_command("snapshots", _snapshots, lake, run)
    add_arg("--dates", nargs="+", type=date.fromisoformat)

    add_command("compact", _compact, lake)
    add_command("tidy", _compact_small_folders, lake)

    add_arg = add_command("check", _check, lake, run)
    add_arg("--suite", choices=_SUITES, default="all")

    add_arg = add_command("train", _train, lake, outcomes, run)
    add_arg("--cross-validate", action=argparse.BooleanOptionalAction, default=True)

    add_arg = add_command("score", _score, lake, run)
    add_arg(
        "--trained-on",
        type=date.fromisoformat,
        help="run date of the classifier to use",
    )

    add_arg = add_command("merge", _merge, lake, run)
    add_arg(
        "--drops",
        help="folder of run_date=<day> folders (default: the lake's own export)",
    )

    add_arg = add_command("track", _track, lake, run)
    add_arg("--events", required=True, help="Parquet files of product events")
    add_arg(
        "--strict",
        action="store_true",
        help="refuse whole hourly batches with a bad event",
    )

    add_arg = add_command(
        "daily", _daily, lake, bundles, outcomes, catalog, worklist, run
    )
    add_arg("--waive-checks", action="store_true", help="score although checks fail")

    add_arg = add_command("stream", _stream, lake, run)
    add_arg("name", choices=STREAMS)
    add_arg("--landing", required=True, help="folder in which the files land")
    add_arg(
        "--interval",
        help="such as '1 minute' (default: work off what is there, then stop)",
    )
    add_arg("--files-per-batch", type=int)

    query_help = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    add_arg = add_command(
        "query", _query, run, epilog=query_help, formatter_class=raw_formatter
    )
    add_arg("name", choices=QUERIES, metavar="name", help="one of the queries below")
    add_arg("--data", required=True, help="folder of <table>.parquet")
    add_arg(
        "--to",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("carelake").setLevel(logging.INFO)
    return args.action(SparkSession.getActiveSession() or build_session(), args) or 0
