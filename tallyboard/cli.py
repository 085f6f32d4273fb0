"""Command-line interface. Each job is a subcommand with its keyword-only parameters as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from tallyboard.jobs import JOBS, Job
from tallyboard.plans.loading.intake import RejectedLinesError
from tallyboard.plans.quality.stored import BrokenRulesError
from tallyboard.session import build_session
from tallyboard.sources.mapping import SourceMapping
from tallyboard.sources.statements import Parameter
from tallyboard.sources.store import Folders

PREVIEW_ROWS = 20


def time_option(text: str) -> datetime:
    """Parse an ISO date or timestamp, or ``now`` for the current local time."""
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def decimal_option(text: str) -> Decimal:
    """Parse an option value as a ``Decimal``."""
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def parameter_option(text: str) -> Parameter:
    """Parse a statement parameter in the format ``name:type=value``."""
    declaration, has_value, value = text.partition("=")
    name, has_type, type_name = declaration.partition(":")
    if not (has_value and has_type):
        raise argparse.ArgumentTypeError("write a parameter as name:type=value")
    return Parameter(name, type_name, value)


_OPTION_PARSERS = {
    datetime: time_option,
    date: date.fromisoformat,
    Decimal: decimal_option,
    Parameter: parameter_option,
    SourceMapping: SourceMapping.from_file,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyboard", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the given tables"
        )
        subparser.add_argument(
            "--warehouse",
            help="folder of the tables that jobs write; without it nothing is kept",
        )
        subparser.add_argument(
            "--catalog",
            default=argparse.SUPPRESS,
            help="namespace of registered tables, which reports read instead of the stored ones",
        )
        subparser.add_argument(
            "--output", help="new folder for the result, instead of a preview"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        hint = hints[name]
        option_type = next(iter(typing.get_args(hint)), hint)
        kwargs = {
            "default": argparse.SUPPRESS,
            "required": parameter.default is parameter.empty,
        }
        if option_type is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        else:
            kwargs["type"] = _OPTION_PARSERS.get(option_type, option_type)
        if typing.get_origin(hint) is Sequence:
            kwargs["nargs"] = "+"
        elif parameter.default not in (None, parameter.empty):
            kwargs["help"] = f"default: {parameter.default}"
        subparser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and write or preview its result."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    folders = Folders(
        options.pop("source"), options.pop("warehouse"), options.pop("catalog", None)
    )
    output = options.pop("output")
    file_format = options.pop("format")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallyboard").setLevel(logging.INFO)

    try:
        result = job(build_session(), folders, **options)
    except (RejectedLinesError, BrokenRulesError) as exc:
        raise SystemExit(f"{job.__name__}: {exc}") from exc
    if output is None:
        result.show(PREVIEW_ROWS, truncate=60)
    else:
        result.write.format(file_format).option("header", True).save(output)
