"""Turn news-crawl archives into clean, labelled pages."""

import argparse
import logging
import os
import sys
import time
from collections.abc import Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill import storage
from newsmill.plans import (
    exports,
    imports,
    ingest,
    maintenance,
    validate,
    validate_table,
)
from newsmill.scorers import KeywordScorer, LanguageModelScorer, Scorer
from newsmill.session import build_session, default_options, get_listing_options
from newsmill.settings import Settings
from newsmill.sources.answer_store import AnswerCache
from newsmill.sources.index_store import IndexStore, read_index
from newsmill.sources.manifests import Month
from newsmill.sources.results import Result
from newsmill.sources.versioned_pages import VersionedPageTable
from newsmill.streaming import landing, mirror
from newsmill.streaming.job import StreamJob
from newsmill.word_model import TrainedScorer
from newsmill.workspace import temporary_workspace

SCORER_SPEC_FORMATS = (
    "keyword, language-model[:<model id>], trained:<folder> or <module>:<factory>"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and clean up its intermediate results on exit."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("newsmill").setLevel(logging.INFO)
    # In local mode every task runs in the driver JVM, and Spark's 1 GB default is not enough.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", f"{max(2048, 512 * os.cpu_count())}m")
    try:
        settings = Settings.load(args.settings)
        spark = SparkSession.getActiveSession() or build_session()
        with temporary_workspace(spark), default_options(
            spark, get_listing_options(spark)
        ):
            args.job(spark, settings, args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"newsmill: {error}", file=sys.stderr)
        return 1
    return 0


def create_scorer(spark: SparkSession, spec: str) -> Scorer:
    """Create a scorer from a command-line spec (see ``SCORER_SPEC_FORMATS``)."""
    kind, _, argument = spec.partition(":")
    if spec == "keyword":
        return KeywordScorer()
    if kind == "language-model":
        return LanguageModelScorer(argument) if argument else LanguageModelScorer()
    if not argument:
        raise ValueError(f"A scorer is one of: {SCORER_SPEC_FORMATS}")
    if kind == "trained":
        return TrainedScorer(storage.qualify_path(spark, argument))
    return resolve_name(spec)()


def _ingest(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Fetch and clean the pending archives for the given months."""
    if args.until_settled:
        _show_counts(
            ingest.ingest_until_settled(spark, settings, args.months), "outcome"
        )
    else:
        _show_counts(
            ingest.ingest_months(spark, settings, args.months).report, "outcome"
        )


def _validate(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Label the pages in a folder of cleaned-page files."""
    scorer = create_scorer(spark, args.scorer)
    cache = AnswerCache(spark, args.answers) if args.answers else None
    options = {"limit": args.limit, "skip_finished": args.resume, "store": cache}
    run = validate.validate_files(
        spark, settings, args.input, args.output, scorer, **options
    )
    _show_counts(run.labelled.unionByName(run.rejected), "label", "reason")


def _run(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Ingest the given months into the page table and label any unlabelled runs."""
    scorer = create_scorer(spark, args.scorer)
    _show_label_counts(
        validate.ingest_and_validate(spark, settings, args.months, scorer)
    )


def _validate_table(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Label the page table, or another table of pages such as the rejects of an earlier run."""
    scorer = settings.supervise(create_scorer(spark, args.scorer))
    batch_size = settings.batch_size
    if args.answers and args.by_archive:
        raise ValueError("--answers and --by-archive exclude each other")
    if args.pages:
        pages = spark.read.parquet(args.pages)
    else:
        pages = ingest.page_table(spark, settings).pages()
    if args.answers:
        cache = AnswerCache(spark, args.answers)
        run = validate_table.validate_with_store(
            pages, args.output, scorer, cache, batch_size
        )
        _show_counts(run.prompts, "asked")
        _show_label_counts(run.pages)
    elif args.by_archive:
        settings.require("scorer_call_seconds")
        _show_label_counts(
            validate_table.validate_by_archive(pages, args.output, scorer, batch_size)
        )
    else:
        _show_label_counts(
            validate.validate_pages(pages, args.output, scorer, batch_size)
        )


def _preview(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Write the first cleaned pages of each archive in a folder."""
    limit = exports.PREVIEW_PAGES if args.limit is None else args.limit
    pages = exports.preview_archives(
        spark, args.input, args.output, settings.rules, limit
    )
    print(f"Wrote {pages.count()} pages to {args.output}")


def _index(spark: SparkSession, _: Settings, args: argparse.Namespace) -> None:
    """Build an index of record locations for the archives in a folder."""
    _show_counts(
        imports.index_archives(spark, args.input, args.output), "record_type", "fault"
    )


def _update_index(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Incrementally update a folder's index, reading only new or modified archives."""
    changes = IndexStore(spark, args.output).update(
        args.input, settings.archives_per_wave
    )
    _show_counts(changes, "change")


def _compact_index(spark: SparkSession, _: Settings, args: argparse.Namespace) -> None:
    """Compact the small segments of an incremental index and list its unused folders."""
    if not storage.exists(f"{storage.qualify_path(spark, args.input)}/_commits"):
        raise FileNotFoundError(f"There is no updated index at {args.input}")
    index = IndexStore(spark, args.input)
    print(f"Merged {index.compact(args.fully)} segments")
    for folder in index.unused_folders():
        print(f"Unused: {folder}")


def _salvage(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Recover the pages that follow corrupt sections of the archives in a stored index."""
    index = read_index(spark, args.input)
    report = imports.salvage_archives(index, args.output, settings.rules).report
    totals = [F.sum(name).alias(name) for name in ("pages", "rejected")]
    report.groupBy("fault").agg(F.count("*").alias("archives"), *totals).orderBy(
        "fault"
    ).show()


def _search(spark: SparkSession, _: Settings, args: argparse.Namespace) -> None:
    """Count the rows that match a predicate in a folder of archives or cleaned-page files."""
    report = imports.search_folder(spark, args.input, args.format, F.expr(args.where))
    totals = [F.sum(name).alias(name) for name in ("matches", "match_bytes")]
    report.groupBy("opened").agg(F.count("*").alias("files"), *totals).orderBy(
        "opened"
    ).show()


def _import_labelled(
    spark: SparkSession, _: Settings, args: argparse.Namespace
) -> None:
    """Load a folder of labelled files into a table."""
    _show_label_counts(imports.import_labelled(spark, args.input, args.output))


def _versions(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Show the version history of the page table, optionally restoring a version first."""
    table = ingest.page_table(spark, settings)
    if not isinstance(table, VersionedPageTable):
        raise ValueError(f"{table.path} is not a versioned page table")
    if args.restore is not None:
        table.restore(args.restore)
    table.history().orderBy(F.desc("version")).show(truncate=False)


def _audit(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Reconcile the manifests, ledgers and output files for the given months."""
    audit = maintenance.audit_outputs(spark, settings, args.months)
    _show_counts(audit, "listed", "logged", "output_state")


def _repair(spark: SparkSession, settings: Settings, _: argparse.Namespace) -> None:
    """Record valid output files that are missing from the ledgers."""
    _show_counts(
        maintenance.mark_completed(spark, settings.require("data_dir").data_dir),
        "added",
    )


def _rebuild(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Re-ingest the archives whose logged output file is missing or corrupt."""
    _show_counts(
        maintenance.repair_outputs(spark, settings, args.months), "found", "outcome"
    )


def _follow(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Fetch and clean each archive that the mirror adds to the manifests for the given months."""
    job = mirror.follow_mirror(
        spark, settings, args.months, args.output, onwards=args.onwards
    )
    _run_streaming_job(job, args)
    _show_counts(job.result().report(), "outcome")


def _watch_archives(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Clean each archive that lands in a folder."""
    _run_streaming_job(
        landing.ingest_landed_archives(spark, args.input, args.output, settings.rules),
        args,
    )


def _watch_pages(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Label each cleaned-page file that lands in a folder."""
    scorer = settings.supervise(create_scorer(spark, args.scorer))
    job = landing.validate_landed_files(
        spark, args.input, args.output, scorer, settings.batch_size
    )
    _run_streaming_job(job, args)


def _run_streaming_job(job: StreamJob, args: argparse.Namespace) -> None:
    if not args.every:
        job.catch_up()
        return
    query = job.follow(args.every)
    try:
        # Poll in Python instead of blocking in the JVM so that Ctrl-C stops the query cleanly.
        while query.isActive:
            time.sleep(1)
    except KeyboardInterrupt:
        query.stop()
    else:
        query.awaitTermination()


def _show_label_counts(result: Result) -> None:
    all_pages = result.kept.unionByName(result.rejected, allowMissingColumns=True)
    _show_counts(all_pages, "label", "reason")


def _show_counts(df: DataFrame, *columns: str) -> None:
    df.groupBy(*columns).count().orderBy(*columns).show(truncate=False)


def _parse_month(text: str) -> Month:
    parsed = datetime.strptime(text, "%Y-%m")
    return parsed.year, parsed.month


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "months": {"nargs": "+", "type": _parse_month, "metavar": "YYYY-MM"},
        "input": {"help": "the folder to read"},
        "output": {"help": "the folder to write"},
        "--settings": {"required": True, "help": "a YAML settings file"},
        "--scorer": {"required": True, "help": SCORER_SPEC_FORMATS},
        "--limit": {"type": int, "help": "how many pages to take from each file"},
        "--every": {
            "help": "keep running, and look for files this often, e.g. '1 minute'"
        },
        "--until-settled": {
            "action": "store_true",
            "help": "retry until nothing more completes",
        },
        "--resume": {
            "action": "store_true",
            "help": "skip the files that already have an output",
        },
        "--onwards": {
            "action": "store_true",
            "help": "also follow all later months as they come",
        },
        "--pages": {
            "help": "a Parquet table of pages to label in place of the page table"
        },
        "--answers": {
            "help": "a folder of stored answers, so that no prompt is sent twice"
        },
        "--by-archive": {
            "action": "store_true",
            "help": "give up on archives that hang the model",
        },
        "--format": {
            "choices": ("warc", "wrc"),
            "default": "warc",
            "help": "the kind of files",
        },
        "--where": {"required": True, "help": "a condition in Spark SQL"},
        "--fully": {
            "action": "store_true",
            "help": "merge all segments, whatever their sizes",
        },
        "--restore": {
            "type": int,
            "metavar": "VERSION",
            "help": "make this version the latest",
        },
    }
    jobs = {
        "ingest": (_ingest, "months", "--until-settled"),
        "validate": (
            _validate,
            "input",
            "output",
            "--scorer",
            "--limit",
            "--resume",
            "--answers",
        ),
        "validate-table": (
            _validate_table,
            *("output", "--scorer", "--pages", "--answers", "--by-archive"),
        ),
        "run": (_run, "months", "--scorer"),
        "preview": (_preview, "input", "output", "--limit"),
        "index": (_index, "input", "output"),
        "update-index": (_update_index, "input", "output"),
        "compact-index": (_compact_index, "input", "--fully"),
        "salvage": (_salvage, "input", "output"),
        "search": (_search, "input", "--format", "--where"),
        "import-labelled": (_import_labelled, "input", "output"),
        "versions": (_versions, "--restore"),
        "audit": (_audit, "months"),
        "repair": (_repair,),
        "rebuild": (_rebuild, "months"),
        "follow": (_follow, "output", "months", "--onwards", "--every"),
        "watch-archives": (_watch_archives, "input", "output", "--every"),
        "watch-pages": (_watch_pages, "input", "output", "--scorer", "--every"),
    }
    parser = argparse.ArgumentParser(prog="newsmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, *option_names) in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--settings", *option_names):
            subparser.add_argument(option, **options[option])
    return parser
