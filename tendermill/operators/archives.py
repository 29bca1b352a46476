"""Parse delivered CSV archives of cleaned records into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from tendermill.operators.normalize import TEXT_PARSERS, curate
from tendermill.schemas import STRING, Dataset

# A field is either quoted, with inner quotes doubled, or runs to the next comma. Spark's CSV reader would parse
# a line with an unclosed quote on a best-effort basis instead of rejecting it.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_csv_lines(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the non-empty lines after each file's header, with a rejection ``reason`` for malformed lines."""
    archives = files.where(
        (col("file_format") == "csv") & (col("dataset") == dataset.name)
    )
    lines = archives.select(
        "file_id", posexplode(split("body", r"\r?\n")).alias("pos", "line")
    )
    line = col("line")
    reason = (
        when(
            line.rlike(
                rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(dataset.cleaned) - 1}}}\z"
            ),
            None,
        )
        .when(
            line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
            "wrong_field_count",
        )
        .otherwise("broken_quotes")
    )
    records = lines.where("pos > 0 AND line != ''")
    return records.select(
        "file_id", expr("pos + 1 AS line_no"), "line", reason.alias("reason")
    )


def _unquote(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def parse_csv_records(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse valid lines into the dataset's cleaned schema; missing-value markers and unparseable values become null."""
    cells = regexp_extract_all(
        concat(lit(","), "line"), lit(f",({_CSV_FIELD_PATTERN})")
    )
    tokenized = lines.where("reason IS NULL").select(
        "file_id", "line_no", cells.alias("cells")
    )
    string_cols = [
        _unquote(tokenized["cells"][index]).alias(name)
        for index, name in enumerate(dataset.cleaned.names)
    ]
    typed_cols = {
        field.name: TEXT_PARSERS[field.dataType](col(field.name))
        for field in dataset.cleaned
        if field.dataType != STRING
    }
    return curate(
        tokenized.select("file_id", "line_no", *string_cols).withColumns(typed_cols)
    )
