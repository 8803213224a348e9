"""Run an export or a job configured by a TOML file. The README lists the file's sections."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from billferry.migration import migrate
from billferry.options import DEFAULT_OPTIONS, Options, Wave
from billferry.plans import all_jobs
from billferry.profiles import PROFILES
from billferry.session import build_session
from billferry.sinks import Output
from billferry.sinks.target import JOB_TABLES, publish
from billferry.sources import Database, Source, native

Settings = Mapping[str, Any]


def _create_source(spark: SparkSession, settings: Settings) -> Source:
    if "database" in settings:
        source = Source.database(spark, Database(**settings["database"]))
    elif "folder" in settings:
        source = Source.of(spark, settings["folder"])
    elif "staged" in settings:
        source = Output(spark, settings["staged"]).as_source()
    else:
        source = Source.frames(spark)
    if "view" in settings:
        target = (
            [_create_source(spark, settings["target"])] if "target" in settings else []
        )
        source = getattr(native, settings["view"])(source, *target)
    for feed, files in settings.get("feeds", {}).items():
        source = source.with_feed(feed, **files)
    return source


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _build_options(defaults: Options, settings: Settings) -> Options:
    """Apply config overrides to ``defaults``. Unless configured, ``as_of`` is now and ``fail_on_empty`` is true."""
    wave = {"wave": Wave(**settings["wave"])} if "wave" in settings else {}
    return replace(
        defaults, **{"as_of": _now(), "fail_on_empty": True, **settings, **wave}
    )


def _run_job(
    job: Callable[..., DataFrame], source: Source, output: Output, settings: Settings
) -> None:
    job_params = inspect.signature(job).parameters
    defaults = {
        name: value
        for name, value in {"out_dir": output.path, "as_of": _now()}.items()
        if name in job_params
    }
    job_kwargs = {**defaults, **settings.get("arguments", {})}
    if "options" in job_params:
        job_kwargs["options"] = _build_options(
            job_params["options"].default, settings.get("options", {})
        )
    elif settings.get("options"):
        raise ValueError(f"{job.__name__} takes [arguments], not [options].")
    if "publish" in settings and job.__name__ not in JOB_TABLES:
        raise ValueError(f"Only these jobs can publish: {', '.join(JOB_TABLES)}.")

    result_df = job(source.spark, source, **job_kwargs)
    if job_kwargs.get("dry_run"):
        print(f"Dry run: {result_df.count()} rows, nothing written.")
        return
    metrics: dict[str, Any] = output.replace_all({"result": result_df})
    if "publish" in settings:
        metrics["statements_to_run"] = publish(
            output, Database(**settings["publish"]), JOB_TABLES[job.__name__]
        )
    output.report(**metrics)


def run(spark: SparkSession, command: str, name: str, settings: Settings) -> None:
    """Run the named export profile or job."""
    source = _create_source(spark, settings["source"])
    output = Output(spark, settings["out_dir"])
    if command == "export":
        profile = resolve_name(name) if ":" in name else name
        migrate(
            profile,
            source,
            output.path,
            _build_options(DEFAULT_OPTIONS, settings.get("options", {})),
        )
    else:
        _run_job(all_jobs()[name], source, output, settings)


def _format_catalog() -> str:
    sections = {"profiles": PROFILES, "jobs": all_jobs()}
    return "\n\n".join(
        "\n".join(
            [
                f"{title}:",
                *(
                    f"  {name}: {inspect.getdoc(item).splitlines()[0]}"
                    for name, item in items.items()
                ),
            ]
        )
        for title, items in sections.items()
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested command."""
    parser = argparse.ArgumentParser(
        prog="billferry",
        description=__doc__,
        epilog=_format_catalog(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=["export", "job"])
    parser.add_argument(
        "name",
        help="a job or profile listed below, or your own profile as module:function",
    )
    parser.add_argument("settings", type=Path, help="the TOML file")
    args = parser.parse_args(argv)
    if args.command == "job" and args.name not in all_jobs():
        parser.error(f"unknown job {args.name!r}; --help lists them")
    settings = tomllib.loads(
        args.settings.read_text(encoding="utf-8"), parse_float=Decimal
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("billferry").setLevel(logging.INFO)
    run(build_session(), args.command, args.name, settings)
