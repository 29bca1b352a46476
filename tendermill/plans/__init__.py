"""Predefined queries and jobs over a directory of Parquet tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output also accept
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "stages",
    "pages",
    "deliveries",
    "cleaning",
    "quality",
    "competition",
    "reports",
    "buyers",
    "vendors",
    "estimates",
    "streams",
    "learning",
)


def get_topic_plans(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a topic's module, keyed by name."""
    module = import_module(f"{__name__}.{topic}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plans of all topics, keyed by name."""
    return {
        name: plan for topic in TOPICS for name, plan in get_topic_plans(topic).items()
    }
