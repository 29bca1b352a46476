"""Store vendor rows parsed from archived pages and reprocess them when the header synonyms change."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tendermill.operators.dedup import first_per_key
from tendermill.operators.details import page_evaluations
from tendermill.operators.joins import collect_catalogue, prefilter_by_keys
from tendermill.operators.shaping import conform_to_schema
from tendermill.schemas import (
    LONG,
    MEASURED_EVALUATIONS,
    TABLES,
    STRING,
    STRING_ARRAY,
    struct,
)
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.batches import AppendTable
from tendermill.sources.logged import KeyedTable
from tendermill.sources.pages import (
    DETAIL_EXTRACTORS,
    filter_pages_by_kind,
    parse_pages,
)
from tendermill.workspace import materialize

_KEY_SCHEMA = struct(page_id=LONG, vendor_name=STRING)
_VALUE_SCHEMA = struct(
    [
        field
        for field in MEASURED_EVALUATIONS.record
        if field.name not in _KEY_SCHEMA.names
    ]
)
_CHANGE_LOG_SCHEMA = struct(
    _KEY_SCHEMA,
    action=STRING,
    changed_fields=STRING_ARRAY,
    old=_VALUE_SCHEMA,
    new=_VALUE_SCHEMA,
)


class SynonymChange(NamedTuple):
    """Fragments to remove from all panels, and ``(panel, field, fragment)`` entries to match last, in given order."""

    withdrawn: Sequence[str] = ()
    added: Sequence[tuple[str, str, str]] = ()

    def applied_to(self, synonyms: DataFrame) -> DataFrame:
        """Return the header synonym lookup table with this change applied."""
        schema = TABLES["header_synonyms"]
        rows = collect_catalogue(conform_to_schema(synonyms, schema))
        max_id, max_order = (
            max((row[name] for row in rows), default=0)
            for name in ("synonym_id", "field_order")
        )
        added_rows = [
            (max_id + offset, panel, max_order, field, fragment)
            for offset, (panel, field, fragment) in enumerate(self.added, 1)
        ]
        retained_rows = [
            tuple(row) for row in rows if row.fragment not in self.withdrawn
        ]
        return synonyms.sparkSession.createDataFrame(
            [*retained_rows, *added_rows], schema
        )


class EvaluationArchive:
    """A table keyed by page and vendor, with a change log of the full old and new rows for every repair.

    A repair writes only changed rows and commits them atomically. The change log is written first but becomes visible
    with the same commit, so an interrupted repair leaves both the table and the log unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self._settings = settings
        self._rows = KeyedTable(
            spark,
            folder,
            "page_evaluations",
            struct(_KEY_SCHEMA, _VALUE_SCHEMA),
            *_KEY_SCHEMA.names,
        )
        self._log = AppendTable(
            spark, folder, "change_log", struct(_CHANGE_LOG_SCHEMA, repair=LONG)
        )

    def _read_pages(self, pages_df: DataFrame, synonyms: DataFrame) -> DataFrame:
        parsed_df = parse_pages(
            filter_pages_by_kind(pages_df, "detail"), *DETAIL_EXTRACTORS
        )
        valid_df = page_evaluations(parsed_df, synonyms, self._settings).where(
            "is_valid"
        )
        return conform_to_schema(
            first_per_key(valid_df, _KEY_SCHEMA.names, ["row_no"]), self._rows.schema
        )

    def rows(self) -> DataFrame:
        """Return the table as of the last committed repair."""
        return self._rows.read()

    def changes(self) -> DataFrame:
        """Return the rows added, changed and removed by each committed ``repair``, numbered from 1."""
        return self._log.read(before=self._rows.next_batch())

    def build(self, pages_df: DataFrame, synonyms: DataFrame) -> None:
        """Initialize the table with the first valid row per page and vendor; do nothing if it already exists."""
        if self._rows.next_batch() == 0:
            self._rows.write(0, self._read_pages(pages_df, synonyms))

    def repair(self, pages_df: DataFrame, synonyms: DataFrame) -> DataFrame:
        """Reparse the given archived pages, upsert or delete their stored rows to match, and return the changes.

        Rows from other pages are unaffected. Nothing is written if there are no changes.
        """
        repair_id = self._rows.next_batch()
        if repair_id == 0:
            raise ValueError("there is no store to repair")
        page_ids_df = pages_df.select("page_id").distinct()
        stored_df = self._rows.read(
            lambda df: prefilter_by_keys(df, page_ids_df, ["page_id"])
        ).join(page_ids_df, "page_id", "semi")
        old_df, new_df = (
            df.select(*_KEY_SCHEMA.names, F.struct(*_VALUE_SCHEMA.names).alias(side))
            for side, df in (
                ("old", stored_df),
                ("new", self._read_pages(pages_df, synonyms)),
            )
        )
        changed_fields_sql = ", ".join(
            f"if(old.{name} <=> new.{name}, NULL, '{name}')"
            for name in sorted(_VALUE_SCHEMA.names)
        )
        diff_df = old_df.join(new_df, _KEY_SCHEMA.names, "full").where(
            "old IS DISTINCT FROM new"
        )
        changes_df = materialize(
            diff_df.selectExpr(
                "*",
                "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS action",
                f"if(action = 'changed', array_compact(array({changed_fields_sql})), array()) AS changed_fields",
                f"{repair_id}L AS repair",
            )
        )
        if not changes_df.isEmpty():
            self._log.write(repair_id, changes_df)
            self._rows.write(
                repair_id,
                changes_df.select(*_KEY_SCHEMA.names, "new.*", "action"),
                col("action") == "removed",
            )
        return changes_df
