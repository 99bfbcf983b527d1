"""Command-line interface for listing and running built-in jobs and processing CSV files."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.catalog import discover_jobs
from panelcast.plans.inputs import STUDY_YEARS
from panelcast.plans.outputs import Outputs
from panelcast.plans.study import run_seasonality_study, run_trend_study
from panelcast.session import build_session
from panelcast.sources.loading import load_exports, load_large_csv, load_series_files

_FIXED_PARAMETERS = ("spark", "data_dir", "output_dir")


def _get_job_options(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.name not in _FIXED_PARAMETERS
    }


def _parse_options(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` pairs. Values are parsed as Python literals unless the option's default is a string."""
    defaults, options = _get_job_options(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        options[name] = (
            raw_value
            if isinstance(defaults[name], str)
            else ast.literal_eval(raw_value)
        )
    return options


def _list_jobs() -> None:
    for name, job in discover_jobs().items():
        options = " ".join(
            f"{option}={default}" for option, default in _get_job_options(job).items()
        )
        print(
            f"{name} {options}".rstrip(),
            inspect.getdoc(job).splitlines()[0],
            sep="\n    ",
        )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    output_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, args.data, **output_kwargs, **args.options)
    return (
        Outputs(spark, args.job, args.output).publish("result", result)
        if args.output
        else result
    )


def _run_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_seasonality_study(
        spark,
        args.input,
        args.output,
        spark.read.parquet(args.holidays),
        tuple(args.years),
    )


def _run_trends(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_trend_study(
        spark,
        args.input,
        args.output,
        args.date_column,
        args.freq,
        args.horizons,
        args.invert,
    )


def _load_file(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_large_csv(
        spark,
        args.file,
        args.output,
        args.schema,
        args.title_lines,
        args.layouts,
        args.optional,
    )[0]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default, that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the ready-made jobs and their options")

    run = subparsers.add_parser("run", help="run a ready-made job")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("data", help="the folder of the input tables")
    run.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="options of the job"
    )
    run.add_argument(
        "--output", help="the folder for the result and for any other tables of the job"
    )
    run.set_defaults(action=_run_job)

    def add_dir_command(
        name: str, summary: str, action: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary)
        command.add_argument("input", help="the folder of CSV files")
        command.add_argument(
            "output",
            help="the folder for the results; files that it has already are skipped",
        )
        command.set_defaults(action=action)
        return command

    for name, load in {"exports": load_exports, "series": load_series_files}.items():
        summary = inspect.getdoc(load).partition(".")[0].lower()
        add_dir_command(
            f"load-{name}",
            summary,
            lambda spark, args, load=load: load(spark, args.input, args.output)[0],
        )
    study = add_dir_command(
        "study", "rank the seasonal peaks in a folder's new downloads", _run_study
    )
    study.add_argument(
        "--holidays",
        required=True,
        help="a Parquet table of country, holiday_date and holiday_name",
    )
    study.add_argument(
        "--years", nargs=2, type=int, default=STUDY_YEARS, metavar=("FIRST", "LAST")
    )
    trends = add_dir_command(
        "trends", "score the recent trends in a folder's new downloads", _run_trends
    )
    trends.add_argument(
        "--date-column", default="Day", help="the first cell of the files' header"
    )
    trends.add_argument("--freq", default="D", help="the frequency at which to score")
    trends.add_argument(
        "--horizons",
        nargs="+",
        type=int,
        default=(14, 30, 90, 365),
        help="numbers of last periods",
    )
    trends.add_argument(
        "--invert", action="store_true", help="let falling values score positive"
    )

    load = subparsers.add_parser(
        "load-file", help="load one CSV file of any size into a typed table"
    )
    load.add_argument("file")
    load.add_argument("output", help="the folder for the tables rows and quarantine")
    load.add_argument(
        "--schema",
        required=True,
        help='columns and their types, as in "site bigint, day date"',
    )
    load.add_argument(
        "--title-lines",
        type=int,
        default=0,
        help="the number of lines above the header",
    )
    load.add_argument(
        "--layouts",
        nargs="+",
        default=(),
        help="strftime layouts of the times; by default ISO",
    )
    load.add_argument(
        "--optional", nargs="+", default=(), help="the columns that may be empty"
    )
    load.set_defaults(action=_load_file)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    if args.command == "run":
        try:
            args.options = _parse_options(discover_jobs()[args.job], args.options)
        except (ValueError, SyntaxError) as error:
            parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    args.action(
        SparkSession.getActiveSession() or build_session(args.master), args
    ).show()
