"""The command line: one subcommand per job, ``stream`` for the streams and ``query`` for all else."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfkin.catalog import QUERIES, TOPICS
from shelfkin.features.tables import with_season_group
from shelfkin.operators.sets.minhash import DEFAULT_MINHASH, MinHash
from shelfkin.plans.assortment_register import read_register, register_assortments
from shelfkin.plans.distances import write_batch_edges, write_slice_edges
from shelfkin.plans.edge_updates import update_edges
from shelfkin.plans.end_to_end import sources_to_edges
from shelfkin.plans.feature_totals import merge_delivery
from shelfkin.plans.features import refresh_feature_tables
from shelfkin.plans.load import DEFAULT_LOAD_SLICES, load_edge_paths, load_edges
from shelfkin.plans.plain_paths import build_edges_from_paths
from shelfkin.plans.preparation import member_sales_enriched
from shelfkin.plans.ratings import INPUT_FILES, keyed_by, write_rating_files
from shelfkin.plans.resumable_sweep import ResumableSweep
from shelfkin.scope import DEFAULT_SCOPE, DateRange, Scope
from shelfkin.session import build_session
from shelfkin.slices import (
    ALL_SLICES,
    SliceKey,
    Slices,
    canonical_level,
    make_slice_key,
)
from shelfkin.sources.layouts import EDGE_FILES, FEATURE_FILES, FEATURE_TABLE
from shelfkin.sources.scratch import write_table
from shelfkin.sources.sliced import Layout
from shelfkin.sources.tables import TableLocations, read_table, resolve_table_locations
from shelfkin.streaming import (
    assortment_sales,
    member_features,
    receipts,
    store_range,
    store_sales,
)
from shelfkin.streaming.feeds import Feed

log = logging.getLogger(__name__)

_SLICE_ARGUMENTS = ("LEVEL", "UNIT", "SEASON")
_STREAMS = {
    "store-sales": store_sales.start,
    "receipts": receipts.start,
    "store-range": store_range.start,
    "assortment-sales": assortment_sales.start,
    "member-features": member_features.start,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command named by ``arguments``, or by the process's own."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfkin").setLevel(logging.INFO)
    options.command(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run every job from the source tables to the loaded edges, going on after a stop."""
    settings = (
        _build_scope(options),
        _build_slices(options),
        _build_minhash(options),
        options.max_distance,
    )
    sources_to_edges(
        spark, _tables(options), options.out, *settings, resume=not options.afresh
    )


def prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the assortments and tag the member sales with them."""
    ids = read_register(spark, options.register) if options.register else None
    member_sales_enriched(
        spark, _tables(options), options.out, _build_scope(options), ids
    )


def features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build or refresh slices of the feature tables."""
    tables = _tables(options)
    if options.sales:
        purchases = with_season_group(spark.read.parquet(options.sales))
    else:
        purchases = read_table(spark, tables, "member_purchases")
    units = read_table(spark, tables, "business_units")
    log.info(
        "wrote %d features",
        refresh_feature_tables(purchases, units, options.out, _build_slices(options)),
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the feature tables as one CSV folder per slice."""
    log.info(
        "exported %d features",
        FEATURE_FILES.write(FEATURE_TABLE.read(spark, options.source), options.out),
    )


def ratings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn feature CSV files into plain, indexed and selected rating files."""
    layout = (
        INPUT_FILES if options.with_divisions or options.divisions else FEATURE_FILES
    )
    layout = _layout(keyed_by(layout, options.entity), options)
    if options.file:
        batches = {
            path: (canonical_level(level), int(unit))
            for path, level, unit in options.file
        }
        rows = replace(layout, folders=INPUT_FILES.folders).read_paths(spark, batches)
    else:
        rows = layout.read(spark, options.source)
    write_rating_files(
        rows, options.out, options.entity, options.metric, options.divisions
    )


def distances(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn rating files into one edge CSV folder per level and unit."""
    edge_count = write_batch_edges(
        spark,
        options.source,
        options.out,
        _build_minhash(options),
        options.max_distance,
    )
    log.info("wrote %d edges", edge_count)


def sweep(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn feature CSV files into one edge CSV folder per slice."""
    rows = _layout(FEATURE_FILES, options).read(spark, options.source)
    slices = _build_slices(options)
    method = {"minhash": _build_minhash(options), "max_distance": options.max_distance}
    if options.resumable:
        ResumableSweep(spark, options.out, options.gzip).run(
            rows.where(slices.condition()), **method
        )
    else:
        log.info(
            "wrote %d edges",
            write_slice_edges(rows, options.out, slices, gzip=options.gzip, **method),
        )


def pair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn feature CSV files with any names into edge files, and load those into OUT/edges."""
    method = (_build_minhash(options), options.max_distance)
    build_edges_from_paths(
        spark,
        _files(options),
        options.out,
        *method,
        layout=_layout(FEATURE_FILES, options),
    )


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load edge CSV folders into a typed table."""
    layout = _layout(EDGE_FILES, options)
    if options.file:
        log.info(
            "loaded %d edges",
            load_edge_paths(spark, _files(options), options.out, layout),
        )
    else:
        log.info(
            "loaded %d edges",
            load_edges(
                spark, options.source, options.out, _build_slices(options), layout
            ),
        )


def register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the unseen ones of a load of weekly assortments to the register of ids."""
    _log_merge_result(
        register_assortments(
            spark.read.parquet(options.source), options.out, options.load
        )
    )


def totals(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a delivery of member purchases into the stored feature totals."""
    _log_merge_result(
        merge_delivery(_read_purchases(spark, options), options.out, options.name)
    )


def changes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a delivery of member purchases into the stored close pairs of each division."""
    update_edges(_read_purchases(spark, options), options.out, options.name).groupBy(
        "change_type"
    ).count().show()


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from a folder of arriving files."""
    start = _STREAMS[options.name]
    accepted = inspect.signature(start).parameters
    context = {"tables": _tables(options), "scope": _build_scope(options)}
    feed = Feed(options.source, options.files_per_batch, options.interval)
    start(
        spark,
        feed,
        options.out,
        **{name: context[name] for name in context if name in accepted},
    ).awaitTermination()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query by name, and show its first rows or store it as Parquet."""
    parameters = {name: _parse_literal(text) for name, text in options.set}
    result = QUERIES[options.name](spark, _tables(options), **parameters)
    if options.out:
        write_table(result, options.out)
    else:
        result.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfkin", description="Store assortments and member similarity."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_sets: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    whole = add(
        run,
        _table_options,
        _out_option,
        _scope_options,
        _slice_options,
        _pairing_options,
    )
    whole.add_argument(
        "--afresh",
        action="store_true",
        help="recompute the stages that an earlier run finished",
    )
    whole.set_defaults(levels=DEFAULT_LOAD_SLICES.levels)
    preparation = add(prepare, _table_options, _out_option, _scope_options)
    preparation.add_argument(
        "--register", help="take the assortment ids from this register"
    )
    feature_job = add(features, _table_options, _out_option, _slice_options)
    feature_job.add_argument(
        "--sales", help="enriched sales written by prepare; default: member_purchases"
    )
    add(export, _source_option, _out_option)

    rating_job = add(
        ratings, _make_input_options_adder("LEVEL", "UNIT"), _csv_option, _out_option
    )
    rating_job.add_argument(
        "--entity", default="member_id", help="the files' first column, such as store"
    )
    rating_job.add_argument(
        "--metric", default="unitqty", help="the column that is the rating"
    )
    rating_job.add_argument(
        "--with-divisions",
        action="store_true",
        help="the files are per batch and have div_no",
    )
    rating_job.add_argument(
        "--divisions", default="", help="keep only these, such as 5,12; needs div_no"
    )

    add(distances, _source_option, _out_option, _pairing_options)
    sweep_job = add(
        sweep,
        _source_option,
        _csv_option,
        _out_option,
        _slice_options,
        _pairing_options,
    )
    sweep_job.add_argument(
        "--resumable",
        action="store_true",
        help="write to OUT/edges and skip finished slices",
    )
    sweep_job.add_argument(
        "--gzip", action="store_true", help="compress the edge files"
    )
    pairing = add(pair, _csv_option, _out_option, _pairing_options)
    pairing.add_argument(
        "--file", required=True, **_file_option_kwargs(*_SLICE_ARGUMENTS)
    )
    loading = add(
        load,
        _make_input_options_adder(*_SLICE_ARGUMENTS),
        _csv_option,
        _out_option,
        _slice_options,
    )
    loading.set_defaults(levels=DEFAULT_LOAD_SLICES.levels)

    add(register, _source_option, _out_option).add_argument(
        "--load", type=int, required=True, help="the load's number"
    )
    for merge in (totals, changes):
        add(merge, _source_option, _out_option).add_argument(
            "--name", required=True, help="tells a replay from news"
        )

    streams = add(stream, _source_option, _table_options, _out_option, _scope_options)
    streams.add_argument("name", choices=_STREAMS)
    streams.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    streams.add_argument(
        "--interval",
        help="such as '5 minutes'; default: work off what has arrived and stop",
    )

    queries = add(query, _table_options)
    queries.formatter_class, queries.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    queries.add_argument("name", choices=QUERIES, metavar="NAME")
    queries.add_argument("--out", help="output folder")
    queries.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    return parser


def _source_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="input folder")


def _file_option_kwargs(*slice_arguments: str) -> dict[str, object]:
    hint = "a CSV file or folder with any name, and the slice it holds; may be repeated"
    return {
        "action": "append",
        "nargs": 1 + len(slice_arguments),
        "metavar": ("PATH", *slice_arguments),
        "help": hint,
    }


def _make_input_options_adder(
    *slice_arguments: str,
) -> Callable[[argparse.ArgumentParser], None]:
    def add_options(parser: argparse.ArgumentParser) -> None:
        either = parser.add_mutually_exclusive_group(required=True)
        either.add_argument(
            "--source", help="input folder, with one folder per slice below it"
        )
        either.add_argument("--file", **_file_option_kwargs(*slice_arguments))

    return add_options


def _csv_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no value has one, so large files can be split",
    )


def _out_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="output folder")


def _table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        required=True,
        help="folder that holds NAME.parquet for each source table",
    )
    parser.add_argument(
        "--table", type=_assignment, action="append", default=[], metavar="NAME=PATH"
    )


def _scope_options(parser: argparse.ArgumentParser) -> None:
    days = {"type": date.fromisoformat, "nargs": 2, "metavar": ("FIRST", "LAST")}
    parser.add_argument("--receipt-days", default=DEFAULT_SCOPE.receipt_days, **days)
    parser.add_argument("--stock-days", default=DEFAULT_SCOPE.stock_days, **days)
    parser.add_argument(
        "--first-sale-day",
        type=date.fromisoformat,
        default=DEFAULT_SCOPE.first_sale_day,
    )
    parser.add_argument("--fiscal-year", type=int, default=DEFAULT_SCOPE.fiscal_year)
    parser.add_argument(
        "--distinct-masters",
        action="store_true",
        help="count repeated master rows once",
    )


def _slice_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--levels", type=canonical_level, nargs="+", default=ALL_SLICES.levels
    )
    parser.add_argument("--units", type=int, nargs="+", default=ALL_SLICES.units)
    parser.add_argument("--seasons", nargs="+", default=ALL_SLICES.seasons)


def _pairing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--hash-tables", type=int, default=DEFAULT_MINHASH.tables)
    parser.add_argument("--seed", type=int, default=DEFAULT_MINHASH.seed)
    parser.add_argument(
        "--exact", action="store_true", help="find every pair instead of min-hashing"
    )
    parser.add_argument(
        "--max-distance",
        type=float,
        help="keep exactly the pairs strictly below this distance",
    )


def _tables(options: argparse.Namespace) -> TableLocations:
    return resolve_table_locations(options.tables, **dict(options.table))


def _build_scope(options: argparse.Namespace) -> Scope:
    return replace(
        DEFAULT_SCOPE,
        receipt_days=DateRange(*options.receipt_days),
        stock_days=DateRange(*options.stock_days),
        first_sale_day=options.first_sale_day,
        fiscal_year=options.fiscal_year,
        count_master_repeats=not options.distinct_masters,
    )


def _build_slices(options: argparse.Namespace) -> Slices:
    return Slices(options.levels, options.units, options.seasons)


def _build_minhash(options: argparse.Namespace) -> MinHash | None:
    return None if options.exact else MinHash(options.hash_tables, options.seed)


def _files(options: argparse.Namespace) -> dict[str, SliceKey]:
    return {path: make_slice_key(*key) for path, *key in options.file}


def _layout(layout: Layout, options: argparse.Namespace) -> Layout:
    return replace(layout, has_line_breaks=not options.no_line_breaks)


def _read_purchases(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_table(spark, {"member_purchases": options.source}, "member_purchases")


def _log_merge_result(is_new: bool) -> None:
    log.info("merged" if is_new else "already merged; nothing changed")


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_literal(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _format_query_list() -> str:
    lines = []
    for topic, queries in TOPICS.items():
        lines += [
            "",
            f"{topic}:",
            *(
                f"  {each.__name__:33}{each.__doc__.splitlines()[0]}"
                for each in queries
            ),
        ]
    return "\n".join(lines)
