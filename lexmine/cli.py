"""Command-line interface."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from lexmine.operators.lexicon import top_words
from lexmine.plans import (
    curation,
    estimates,
    files,
    lexicons,
    models,
    saved_runs,
    segmenting,
    stages,
    tuning,
    upkeep,
    usage,
)
from lexmine.session import build_session
from lexmine.settings import DEFAULT, PREVIEW, Settings
from lexmine.sources.folders import Folder
from lexmine.sources.lexicon_files import write_lexicon
from lexmine.sources.text_files import stream_lines
from lexmine.streaming.lexicons import FileLexicon


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs that run on a directory of tables, keyed by name."""
    modules = (
        lexicons,
        stages,
        tuning,
        curation,
        saved_runs,
        segmenting,
        usage,
        upkeep,
        estimates,
        models,
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


_SHARED_ARGUMENTS = {
    "input": {"help": "a UTF-8 text file, a folder of them, or a pattern"},
    "output": {"help": "a folder that does not exist yet"},
    "job": {
        "choices": list(get_table_jobs()),
        "metavar": "job",
        "help": "a name that the command 'jobs' lists",
    },
    "data_dir": {"help": "the folder of tables"},
    "--whole": {
        "action": "store_true",
        "help": "judge all input as one text, not shard by shard",
    },
}

_SETTING_HELP = {
    "max_len": "the longest word, in characters",
    "min_count": "how often a word must occur in a shard",
    "min_cohesion": "how many times above chance its parts must meet",
    "min_freedom": "the entropy that its neighbours must exceed on both sides",
    "shard_bytes": "the raw size of a shard",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"lexmine: {error}", file=sys.stderr)
        return 1
    return 0


def _discover(options: argparse.Namespace) -> None:
    settings = _settings(options)
    paths = (options.input, options.output)
    if options.state is None:
        files.discover_words_files(
            _get_or_create_session(), *paths, settings, not options.whole, options.files
        )
    elif options.whole:
        raise ValueError("only a sharded run can be resumed")
    else:
        files.discover_words_files_resumably(
            _get_or_create_session(),
            *paths,
            options.state,
            settings,
            options.files,
            options.wave,
        )


def _watch(options: argparse.Namespace) -> None:
    settings = _settings(options)
    spark = _get_or_create_session()
    if options.output:
        Folder(spark, options.output).require_new()
    lines_df = stream_lines(spark, options.input)
    job = FileLexicon(spark, options.state, settings)
    if options.every:
        job.start(lines_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(lines_df)
    if options.output:
        write_lexicon(job.lexicon(), options.output)


def _top(options: argparse.Namespace) -> None:
    settings = _settings(options)
    words_df = files.find_words_in_files(
        _get_or_create_session(), options.input, settings, not options.whole
    )
    for row in top_words(words_df, options.k).collect():
        print(f"{row.word}\t{row.freq}")


def _import(options: argparse.Namespace) -> None:
    files.import_corpus(_get_or_create_session(), options.input, options.output)


def _run(options: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    job = get_table_jobs()[options.job]
    Folder(spark, options.output).require_new()
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result_df = job(
        spark,
        options.data_dir,
        **({"out_dir": f"{options.output}/stored"} if accepts_out_dir else {}),
    )
    result_df.write.parquet(f"{options.output}/result")


def _list(_: argparse.Namespace) -> None:
    for name, job in get_table_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lexmine", description="Find the words in text that has no spaces."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_SHARED_ARGUMENTS[argument])
        return subparser

    discover = add_command(
        "discover",
        _discover,
        "write the ranked lexicon of text files",
        "input",
        "output",
        "--whole",
    )
    discover.add_argument("--files", type=int, help="the most output files to write")
    discover.add_argument(
        "--state", help="a folder for finished shards, from which a stopped run resumes"
    )
    discover.add_argument(
        "--wave",
        type=int,
        help="with --state, the shards between saves (default: 8 per core)",
    )
    _add_settings_arguments(discover, DEFAULT)

    top = add_command(
        "top", _top, "print the most frequent words of text files", "input", "--whole"
    )
    top.add_argument(
        "-k", type=int, default=1000, help="how many words (default: %(default)s)"
    )
    _add_settings_arguments(top, PREVIEW)

    watch = add_command(
        "watch",
        _watch,
        "add the words of each newly arrived file to a running lexicon",
        "input",
    )
    watch.add_argument("state", help="the folder that keeps the lexicon between runs")
    mode_group = watch.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        help="keep running, and look for files at an interval such as '10 minutes'",
    )
    mode_group.add_argument(
        "--output", help="a new folder to write the ranked lexicon to afterwards"
    )
    _add_settings_arguments(watch, DEFAULT)

    add_command(
        "import",
        _import,
        "store text files as a table of numbered lines",
        "input",
        "output",
    )
    add_command("jobs", _list, "list the ready-made jobs")
    add_command(
        "run",
        _run,
        "run a ready-made job on a folder of Parquet tables",
        "job",
        "data_dir",
        "output",
    )
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser, preset: Settings) -> None:
    for field in fields(Settings):
        help_text = f"{_SETTING_HELP[field.name]} (default: %(default)s)"
        flag = "--" + field.name.replace("_", "-")
        parser.add_argument(
            flag,
            type=field.type,
            default=getattr(preset, field.name),
            metavar="N",
            help=help_text,
        )
