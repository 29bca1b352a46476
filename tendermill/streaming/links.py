"""Stateful matching of result links to their detail pages, which may arrive any number of batches later.

Each batch first joins its own cards and captures. For each link it then forwards only the first capture and, per crawl
run, an aggregate of the unmatched cards, so even a hot key on a third of the pages reaches the state store as a few
rows. The state holds only pending links, and a batch touches only the links that it references.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from tendermill.operators.cards import with_detail_pages
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.schemas import LONG, STRING, struct
from tendermill.sources.documents import register_pickle_by_value

register_pickle_by_value(__name__)

CAPTURE_SCHEMA = struct(result_url=STRING, page_id=LONG)

_RESOLVED_LINK_SCHEMA = struct(run_id=LONG, new_cards=LONG, detail_page_id=LONG)
_PENDING_STATE_SCHEMA = struct(
    since=LONG, run_ids=ArrayType(LONG), new_cards=ArrayType(LONG)
)

# One row per link, crawl run and detail page (null while pending), with the number of new cards that link to it.
LINK_SCHEMA = struct(CAPTURE_SCHEMA, _RESOLVED_LINK_SCHEMA)


def resolve_batch_links(cards: DataFrame, captures: DataFrame) -> DataFrame:
    """Join a batch's cards (with ``is_new``) to its captures (``url``, ``page_id``) and return ``LINK_SCHEMA`` rows."""
    cards_with_url = cards.where("result_url IS NOT NULL").select(
        "result_url", "page_id", "run_id", "is_new"
    )
    joined = with_detail_pages(
        cards_with_url, captures.withColumn("page_kind", lit("detail"))
    )
    aggregates = alias_columns(page_id=F.min("page_id"), new_cards=count_if("is_new"))
    return joined.groupBy("result_url", "run_id", "detail_page_id").agg(*aggregates)


def get_first_captures(captures: DataFrame) -> DataFrame:
    """Return a batch's first capture per link as ``CAPTURE_SCHEMA`` rows. Later ones cannot match earlier batches."""
    return captures.groupBy(col("url").alias("result_url")).agg(
        F.min("page_id").alias("page_id")
    )


def _update_link_state(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    pending_since, run_ids, counts = state.get if state.exists else (None, [], [])
    pending = Counter(dict(zip(run_ids, counts)))
    resolved = []
    events = sorted(event for pdf in frames for event in pdf.to_numpy().tolist())
    for _, page_id, is_capture, run_id, new_cards in events:
        if is_capture and pending and page_id > pending_since:
            resolved += [
                (pending_run_id, count, page_id)
                for pending_run_id, count in pending.items()
            ]
            pending.clear()
        elif not is_capture and (new_cards or not pending):
            pending_since = pending_since if pending else page_id
            pending[run_id] += new_cards
    if pending:
        state.update((pending_since, list(pending), list(pending.values())))
    elif state.exists:
        state.remove()
    if resolved:
        yield pd.DataFrame(resolved, columns=_RESOLVED_LINK_SCHEMA.names)


def resolve_late_links(links: DataFrame, captures: DataFrame) -> DataFrame:
    """Match ``LINK_SCHEMA`` and ``CAPTURE_SCHEMA`` streams, emitting pending links when their detail page arrives."""
    pending = links.where("detail_page_id IS NULL").withColumn("is_capture", lit(False))
    capture_events = captures.selectExpr(
        "*", "true AS is_capture", "0L AS run_id", "0L AS new_cards"
    )
    events = union_by_name([pending, capture_events]).select(
        "result_url", "page_id", "is_capture", "run_id", "new_cards"
    )
    observed = events.observe(
        "waiting", count_if(~col("is_capture")).alias("links_left_waiting")
    )
    resolved = observed.groupBy("result_url").applyInPandasWithState(
        _update_link_state,
        _RESOLVED_LINK_SCHEMA,
        _PENDING_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return resolved.observe("resolved", F.count("*").alias("links_resolved_late"))


def waiting_links(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the ``resolve_late_links`` state: each pending URL, its first page (``since``) and its new card count."""
    state = spark.read.load(checkpoint, "statestore").select(
        "key.result_url", "value.groupState.*"
    )
    return state.selectExpr(
        "result_url",
        "since",
        "aggregate(new_cards, 0L, (sum, cards) -> sum + cards) AS new_cards",
    )
