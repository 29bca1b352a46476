"""Test helpers for building synthetic rows and HTML pages and for injecting failures."""

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pytest import MonkeyPatch

from tendermill.schemas import TABLES
from tendermill.sources.batches import AppendTable
from tendermill.sources.logged import LoggedTable
from tendermill.streaming.feeds import Feed
from tendermill.streaming.steps import StepRunner, drain
from tendermill.workspace import get_shared_dir

START_TIME = datetime(2024, 3, 9, 20)


def bid_id(number: int) -> str:
    return f"TND/2025/B/{number}"


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to a folder as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])),
        TABLES[table_name],
    )


def inject_write_failure(
    monkeypatch: MonkeyPatch, table_name: str, batch_id: int, completes: bool
) -> None:
    """Make a job fail on the given table and batch, after the write if `completes` is true and before it otherwise.

    Tables in the shared directory are excluded because they belong to plans running concurrently with the test.
    """

    def wrap_write(write: Callable) -> Callable:
        def failing_write(
            table: AppendTable | LoggedTable, current_batch_id: int, df: DataFrame
        ) -> DataFrame | None:
            is_shared = table.path.startswith(get_shared_dir(table.spark))
            if (Path(table.path).stem, current_batch_id) != (
                table_name,
                batch_id,
            ) or is_shared:
                return write(table, current_batch_id, df)
            if completes:
                write(table, current_batch_id, df)
            raise OSError("stopped for the test")

        return failing_write

    for table_cls in (AppendTable, LoggedTable):
        monkeypatch.setattr(table_cls, "write", wrap_write(table_cls.write))


class FakeFeed:
    """A streaming source that tests append rows to, one Parquet file at a time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        table_name: str,
        run: StepRunner = drain,
    ):
        self.folder = folder / table_name
        self.folder.mkdir()
        self.feed = Feed(spark, str(self.folder), TABLES[table_name], run=run)

    def deliver(self, *rows: dict) -> Feed:
        temp_path = self.folder / f"_{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(self.feed.schema)), temp_path
        )
        temp_path.rename(self.folder / temp_path.name[1:])
        return self.feed


def card(number: int) -> str:
    return f"""<div class="card"><a class="bid_no_hover" href="/showbidDocument/{number}">{bid_id(number)}</a>
        <a href="/getBidResultView/{number}">Outcome</a></div>"""


def make_seller_table_html(
    panel_id: str, headers: Iterable[str], rows: Iterable[Iterable[object]]
) -> str:
    head = "".join(f"<th>{header}</th>" for header in headers)
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>\n" for row in rows
    )
    return f'<div id="{panel_id}"><table><thead><tr>{head}</tr></thead>{body}</table></div>'


def make_result_html(number: int, *quotes: tuple[str, str, str]) -> str:
    """Build detail page HTML with one financial row per (name, price, rank) quote."""
    rows = [
        (serial_no, name, "bolt", price, rank)
        for serial_no, (name, price, rank) in enumerate(quotes, 1)
    ]
    heading = f'<div class="block_bid_no"><span><b>{bid_id(number)}</b></span></div>'
    return heading + make_seller_table_html(
        "collapseThree", ("S.No.", "Seller", "Item", "Price", "Rank"), rows
    )


def page(
    page_id: int, html: str | None, result_of: int | None = None, run_id: int = 1
) -> dict:
    """Build a row for a listing page or, if `result_of` is set, for the detail page that card's result link targets."""
    path = "tenders" if result_of is None else f"getBidResultView/{result_of}"
    return {
        "page_id": page_id,
        "run_id": run_id,
        "captured_at": START_TIME + timedelta(days=page_id),
        "page_kind": "listing" if result_of is None else "detail",
        "url": f"https://bids.portal.example/{path}",
        "html": html,
    }


def make_synonym_rows() -> list[dict]:
    common_fields = {"s_no": "s.no #", "seller_name": "seller vendor name"}
    panels = {
        "technical": common_fields
        | {
            "participated_on": "date",
            "mse_mii_status": "mse",
            "tech_status": "status result",
        },
        "financial": common_fields
        | {"offered_item": "item", "quoted_price": "price amount", "rank": "rank l1"},
    }
    rows = [
        {
            "panel": panel,
            "field_order": order,
            "field_name": field,
            "fragment": fragment,
        }
        for panel, fields in panels.items()
        for order, (field, fragments) in enumerate(fields.items())
        for fragment in fragments.split()
    ]
    return [row | {"synonym_id": len(rows) - index} for index, row in enumerate(rows)]
