"""Command-line interface to list and run plans, publish reports, run portal pipelines, repair a store and import files."""

import argparse
import inspect
import json
import logging
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from tendermill.jobs.briefings import publish_briefings
from tendermill.jobs.portals import Portal, run_portal_pipelines
from tendermill.jobs.publishing import publish_cleaned
from tendermill.jobs.reprocessing import EvaluationArchive
from tendermill.plans import TOPICS, get_all_plans, get_topic_plans
from tendermill.session import build_session
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.handovers import read_delivered_files
from tendermill.sources.releases import get_current_release
from tendermill.sources.tables import read_table, table_path, write_table
from tendermill.streaming.steps import ContinuousRunner


def _load_json_argument(argument: str) -> dict | list:
    """Parse an argument that is either inline JSON or the path to a JSON file."""
    return json.loads(
        argument
        if argument.lstrip().startswith(("{", "["))
        else Path(argument).read_text()
    )


def _settings(argument: str) -> Settings:
    return Settings.from_mapping(_load_json_argument(argument))


def _parse_portals(argument: str) -> list[Portal]:
    configs = _load_json_argument(argument)
    return [
        Portal(
            config["name"],
            config["input"],
            Settings.from_mapping(config.get("settings", {})),
        )
        for config in configs
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tendermill", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master URL, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every plan and what it does")
    run = subparsers.add_parser("run", help="run one plan")
    run.add_argument("plan", choices=get_all_plans(), metavar="PLAN")
    run.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    run.add_argument(
        "--output", help="the folder for the result and whatever else the plan writes"
    )
    run.add_argument(
        "--follow",
        action="store_true",
        help="let a streaming plan take in its tables' new files",
    )
    run.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="with --follow, keep looking for files this often",
    )
    publish = subparsers.add_parser(
        "publish", help="publish all reports from a folder of cleaned CSV tables"
    )
    brief = subparsers.add_parser(
        "brief",
        help="publish weekly briefings from the tables of the normalize_* plans",
    )
    for subparser in (publish, brief):
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder of cleaned tables, which is only read",
        )
        subparser.add_argument(
            "--output", required=True, help="the folder that gets a new release"
        )
    current = subparsers.add_parser(
        "current", help="print the path of the release that is in force"
    )
    current.add_argument("folder", help="a folder of published reports or briefings")
    repair = subparsers.add_parser(
        "repair", help="read archived pages anew and repair the stored vendor rows"
    )
    repair.add_argument(
        "--input",
        required=True,
        help="the folder with portal_pages and the new header_synonyms",
    )
    repair.add_argument("--output", required=True, help="the folder of the store")
    portals = subparsers.add_parser(
        "portals",
        help="ingest, clean and report several portals, each by its own rules",
    )
    portals.add_argument(
        "portals",
        type=_parse_portals,
        help="a JSON list of name, input and settings, or a file with it",
    )
    portals.add_argument(
        "--output", required=True, help="the folder that gets a subfolder per portal"
    )
    import_files = subparsers.add_parser(
        "import-files", help="store a folder of JSON and CSV files as export_files"
    )
    import_files.add_argument(
        "--input", required=True, help="the folder that holds the files"
    )
    import_files.add_argument(
        "--output",
        required=True,
        help="a folder of tables that has no export_files yet",
    )
    for subparser in (run, publish, brief, repair):
        subparser.add_argument(
            "--settings",
            type=_settings,
            default=DEFAULTS,
            help="a JSON object, or a file with it",
        )
    for subparser in (run, publish, portals):
        subparser.add_argument(
            "--generated-at",
            type=datetime.fromisoformat,
            help="the time stamp of written reports",
        )
    return parser


def _format_plan_list() -> Iterator[str]:
    for topic in TOPICS:
        yield topic
        for name, plan in get_topic_plans(topic).items():
            yield f"  {name}: {inspect.getdoc(plan).splitlines()[0]}"


def _run_plan(args: argparse.Namespace) -> None:
    plan = get_all_plans()[args.plan]
    cli_options = vars(args) | {"output_dir": args.output}
    plan_kwargs = {
        name: value
        for name, value in cli_options.items()
        if name in inspect.signature(plan).parameters
    }
    if args.follow and not (args.output and "follow" in plan_kwargs):
        raise SystemExit(
            "--follow needs a streaming plan, and --output for its checkpoint"
        )
    if args.every is not None:
        if not args.follow:
            raise SystemExit("--every needs --follow")
        with ContinuousRunner(timedelta(seconds=args.every)) as runner:
            plan(
                build_session(args.master),
                args.input,
                **plan_kwargs | {"follow": runner},
            )
            return runner.wait()
    result = plan(build_session(args.master), args.input, **plan_kwargs)
    if args.output:
        result = write_table(result, f"{args.output}/results", args.plan)
    result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tendermill").setLevel(logging.INFO)
    if args.command == "list":
        print("\n".join(_format_plan_list()))
    elif args.command == "run":
        _run_plan(args)
    elif args.command == "publish":
        spark = build_session(args.master)
        publish_cleaned(
            spark, args.input, args.output, args.generated_at, args.settings
        ).show()
    elif args.command == "brief":
        publish_briefings(
            build_session(args.master), args.input, args.output, args.settings
        ).show()
    elif args.command == "current":
        print(get_current_release(build_session(args.master), args.folder))
    elif args.command == "repair":
        spark = build_session(args.master)
        pages, synonyms = (
            read_table(spark, args.input, name)
            for name in ("portal_pages", "header_synonyms")
        )
        changes = EvaluationArchive(spark, args.output, args.settings).repair(
            pages, synonyms
        )
        changes.groupBy("action").count().show()
    elif args.command == "portals":
        spark = build_session(args.master)
        run_portal_pipelines(spark, args.portals, args.output, args.generated_at).show(
            vertical=True
        )
    else:
        files = read_delivered_files(build_session(args.master), args.input)
        files.write.parquet(
            table_path(args.output, "export_files"), mode="errorifexists"
        )
