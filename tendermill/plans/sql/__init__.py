"""Reference implementations of the plans in plain DuckDB SQL, run over views of the input tables.

The statements use window functions and self-joins freely and are not designed to scale. Tests compare each
plan's output with that of the SQL constant of the same name in the matching topic module.
"""

from importlib import import_module
from importlib.util import find_spec

from tendermill.plans import TOPICS, get_topic_plans


def get_all_statements() -> dict[str, str]:
    """Return the reference SQL statements keyed by plan name, skipping plans that have none."""
    statements = {}
    for topic in TOPICS:
        if find_spec(f"{__name__}.{topic}"):
            constants = vars(import_module(f"{__name__}.{topic}"))
            statements |= {
                name: constants[name.upper()]
                for name in get_topic_plans(topic)
                if name.upper() in constants
            }
    return statements
