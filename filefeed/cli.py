"""Command-line interface: ``python -m filefeed COMMAND``. Tables are passed as Parquet paths."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pkgutil import resolve_name

from filefeed import commands
from filefeed.connectors.live_ftp import netrc_password
from filefeed.formats.codecs import CODECS
from filefeed.queries.catalog import find_queries
from filefeed.scratch import scratch_scope
from filefeed.session import build_session
from filefeed.settings import SettingsError
from filefeed.sinks.large_files import ACTIONS
from filefeed.sinks.tables import Run
from filefeed.storage import qualify_path

_MAX_DISPLAY_ROWS = 100

_RELAY_OPTIONS = (
    "--input --settings --now --destination --target-dir --existing --kafka --remover"
)
_SITE_OPTIONS = "--sites --snapshot --passwords"
# Maps each command to the options it accepts in addition to --output and --run.
_COMMANDS = {
    commands.ingest: "--input --settings --now --remover",
    commands.watch: "--input --settings --every --batch-size --remover",
    commands.run_feeds: _RELAY_OPTIONS,
    commands.stream_feeds: f"{_RELAY_OPTIONS} --every --batch-size",
    commands.release: "--input --settings --receipts --remover",
    commands.verify: "--input --receipts",
    commands.compress: "--input --codec",
    commands.decompress: "--input --codec",
    commands.convert: "--input --action --codec --destination",
    commands.unpack: "--input --destination",
    commands.bundle: "--input --settings --now --destination --backfill --remover",
    commands.ship: "--input --settings --now --destination --remover",
    commands.send: "--input --now",
    commands.receive: "--input --destination",
    commands.list_sites: _SITE_OPTIONS,
    commands.fetch: f"--input {_SITE_OPTIONS}",
    commands.upload: f"--input --settings {_SITE_OPTIONS}",
    commands.forward: f"--input --endpoint {_SITE_OPTIONS} --remover",
    commands.call: "--input --sites --snapshot",
    commands.query: "name --input",
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _cluster(text: str) -> tuple[str, str]:
    name, servers = text.split("=", 1)
    return name, servers


def _options() -> dict[str, dict]:
    callable_option = {"type": resolve_name, "metavar": "MODULE:NAME"}
    return {
        "name": {
            "choices": sorted(find_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "--input": {"required": True},
        "--output": {"required": True, "help": "folder for the job's tables"},
        "--run": {"help": "the same name resumes a run (default: from the time)"},
        "--now": {
            "type": _instant,
            "help": "ISO time; UTC without a zone (default: the clock)",
        },
        "--settings": {"required": True, "help": "the table of feed settings"},
        "--receipts": {"required": True, "help": "the table of delivery receipts"},
        "--destination": {"help": "folder for files (default: OUTPUT/destination)"},
        "--remover": {
            **callable_option,
            "help": "what deletes a source: os:unlink, or for a site ftplib:FTP.delete "
            "(default: nothing is deleted)",
        },
        "--every": {
            "type": _seconds,
            "metavar": "SECONDS",
            "help": "default: poll just once",
        },
        "--batch-size": {"type": int, "help": "the most files in one batch"},
        "--target-dir": {"metavar": "SQL", "help": "expression for each file's folder"},
        "--existing": {
            "help": "table of entries to reckon with beside those in the destination"
        },
        "--kafka": {
            "action": "append",
            "type": _cluster,
            "metavar": "CLUSTER=SERVERS",
            "help": "brokers of 'main' and 'second' (default: tables in OUTPUT/brokers)",
        },
        "--backfill": {"action": "store_true", "help": "rebuild every closed hour"},
        "--action": {"required": True, "choices": ACTIONS},
        "--codec": {
            "choices": list(CODECS),
            "help": "default for records: by their MIME type",
        },
        "--sites": {"required": True, "help": "the table of remote sites"},
        "--snapshot": {
            "help": "table of remote entries that stands in for all servers"
        },
        "--passwords": {
            **callable_option,
            "default": netrc_password,
            "help": "function of host and login (default: ~/.netrc on the executors)",
        },
        "--endpoint": {
            "required": True,
            "metavar": "URL",
            "help": "where files are posted",
        },
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="filefeed", description="File feeds as Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = _options()
    for job, option_names in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        for option in [*option_names.split(), "--output", "--run"]:
            command.add_argument(option, **options[option])
        # Streaming commands leave `now` unset so that each micro-batch uses the current time.
        command.set_defaults(
            job=job, now=None if "--every" in option_names else datetime.now(UTC)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session()
    run_name = args.run or f"{args.now or datetime.now(UTC):%Y%m%dT%H%M%S}"
    print(f"filefeed: if stopped, resume with --run {run_name}", file=sys.stderr)
    try:
        with scratch_scope(spark):
            summary = args.job(
                Run(spark, qualify_path(spark, args.output), run_name), args
            )
            summary.show(_MAX_DISPLAY_ROWS, truncate=False)
    except SettingsError as error:
        print(f"filefeed: {error}", file=sys.stderr)
        return 2
    return 0
