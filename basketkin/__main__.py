"""Run a job from the command line: `python -m basketkin <job> <data folder> [options]`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections import ChainMap
from collections.abc import Callable, Sequence
from typing import Any

from basketkin.plans.catalog import all_jobs
from basketkin.session import build_session


def _get_default_params(job: Callable) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _expand_options(name: str, default: Any) -> dict[str, Any]:
    """Return a parameter's CLI options and defaults, recursively flattening dataclass fields."""
    if dataclasses.is_dataclass(default):
        return dict(
            ChainMap(
                *(_expand_options(*field) for field in reversed(vars(default).items()))
            )
        )
    return (
        {name: default} if isinstance(default, int | float | str | tuple | None) else {}
    )


def _resolve_param(name: str, default: Any, cli_args: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(default):
        fields = {
            field: _resolve_param(field, value, cli_args)
            for field, value in vars(default).items()
        }
        return dataclasses.replace(default, **fields)
    return cli_args.get(name, default)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketkin", description="Basket affinity on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", help="a new folder for the resulting rows, as Parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        annotations = inspect.get_annotations(job, eval_str=True)
        for parameter, default in _get_default_params(job).items():
            for option, value in _expand_options(parameter, default).items():
                flag = f"--{option.replace('_', '-')}"
                if isinstance(value, bool):
                    subparser.add_argument(flag, action="store_true")
                    continue
                if isinstance(value, tuple):
                    subparser.add_argument(
                        flag, type=type(value[0]), nargs="+", default=value
                    )
                    continue
                if option == "output":
                    subparser.add_argument(
                        flag, required=True, help="the folder for stored tables"
                    )
                    continue
                optional_type = int if annotations.get(option) == int | None else str
                arg_type = optional_type if value is None else type(value)
                subparser.add_argument(
                    flag, type=arg_type, default=value, help=f"default: {value}"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    cli_args = vars(build_parser().parse_args(argv))
    job = all_jobs()[cli_args["job"]]
    job_kwargs = {
        name: _resolve_param(name, default, cli_args)
        for name, default in _get_default_params(job).items()
    }

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketkin").setLevel(logging.INFO)
    result = job(build_session(cli_args["master"]), cli_args["data_dir"], **job_kwargs)
    if cli_args["save"]:
        result.write.parquet(cli_args["save"])
    else:
        result.show()


if __name__ == "__main__":
    main()
