"""Row-by-row reference implementations for processing JSON and CSV export files."""

import csv
import json
import re
from collections import Counter
from typing import NamedTuple

from tendermill.schemas import (
    DATASETS,
    EVALUATIONS,
    BOOLEAN,
    LISTINGS,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP,
)
from tests.brute_force.values import (
    amount,
    clean,
    count,
    firsts,
    moment,
    select_columns,
    table,
    unmarked,
    convert_fractions_to_floats,
)


class JsonNumber(NamedTuple):
    spelling: str


JSON_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def load(body):
    if body is None:
        return "missing", []
    try:
        value = json.loads(
            body, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return "malformed", []
    return ("ok", value) if type(value) is list else ("not_array", [])


def load_json_files(data_dir):
    return [
        (file, *load(file["body"]))
        for file in table(data_dir, "export_files")
        if file["file_format"] == "json"
    ]


def elements(data_dir, dataset):
    return [
        ({"file_id": file["file_id"], "record_no": record_no}, value)
        for file, _, values in load_json_files(data_dir)
        for record_no, value in enumerate(values, 1)
        if file["dataset"] == dataset.name
    ]


def load_json_objects(data_dir, dataset):
    return [
        (lineage, value)
        for lineage, value in elements(data_dir, dataset)
        if isinstance(value, dict)
    ]


def spelled(value):
    return (
        value.spelling
        if isinstance(value, JsonNumber)
        else str(value) if isinstance(value, (str, bool)) else None
    )


def flag(value):
    if isinstance(value, JsonNumber):
        return float(value.spelling) != 0
    boolean_literals = dict.fromkeys(("true", "yes", "1", "qualified"), True)
    boolean_literals |= dict.fromkeys(
        ("false", "no", "0", "disqualified", "n/a", ""), False
    )
    return (
        None
        if spelled(value) is None
        else boolean_literals.get(spelled(value).strip().lower())
    )


def cast_record(record, dataset):
    parsers = {STRING: clean, MONEY: amount, LONG: count, TIMESTAMP: moment}
    return {
        field.name: (
            flag(raw_value)
            if field.dataType == BOOLEAN
            else parsers[field.dataType](spelled(raw_value))
        )
        for field in dataset.cleaned
        for raw_value in [record.get(field.name)]
    }


def normalize_records(data_dir, dataset):
    rows = [
        lineage | cast_record(record, dataset)
        for lineage, record in load_json_objects(data_dir, dataset)
    ]
    return firsts(rows, lambda row: tuple(row[name] for name in dataset.key))


def read_raw_json_files(data_dir):
    rows = []
    for file, state, values in load_json_files(data_dir):
        object_count = sum(isinstance(value, dict) for value in values)
        counts = {
            "record_count": len(values),
            "object_count": object_count,
            "malformed_count": len(values) - object_count,
        }
        rows.append(
            select_columns(file, "file_id", "dataset") | {"file_state": state} | counts
        )
    return rows


def load_evaluation_records(data_dir):
    return convert_fractions_to_floats(
        lineage
        | cast_record(record, EVALUATIONS)
        | {"extra_fields": sorted(set(record) - set(EVALUATIONS.record.names))}
        for lineage, record in load_json_objects(data_dir, EVALUATIONS)
    )


def json_schema_drift(data_dir):
    rows = []
    for dataset in DATASETS:
        records = [record for _, record in load_json_objects(data_dir, dataset)]
        for name in set(dataset.record.names).union(*records):
            type_counts = Counter(
                JSON_TYPE_NAMES[type(record[name])] if name in record else "absent"
                for record in records
            )
            field = {
                "dataset": dataset.name,
                "field_name": name,
                "is_expected": name in dataset.record.names,
            }
            rows.append(
                field
                | {
                    f"{type_name}_count": type_counts[type_name]
                    for type_name in ("absent", *JSON_TYPE_NAMES.values())
                }
            )
    return rows


def read_cleaned_csv_files(data_dir):
    parsers = {STRING: unmarked, MONEY: amount, LONG: count, TIMESTAMP: moment}
    rows = []
    for file in table(data_dir, "export_files"):
        if (file["file_format"], file["dataset"]) != ("csv", LISTINGS.name):
            continue
        for line_no, line in enumerate(re.split("\r?\n", file["body"] or "")[1:], 2):
            try:
                cells = next(csv.reader([line], strict=True))
            except csv.Error:
                continue
            if len(cells) == len(LISTINGS.cleaned):
                values = {
                    field.name: parsers[field.dataType](cell)
                    for field, cell in zip(LISTINGS.cleaned, cells)
                }
                rows.append({"file_id": file["file_id"], "line_no": line_no} | values)
    return convert_fractions_to_floats(rows)


def append_new_records(data_dir):
    rows = []
    for dataset in DATASETS:
        action_by_key = {
            tuple(row[name] for name in dataset.key): "already_stored"
            for row in table(data_dir, dataset.name)
        }
        for lineage, record in load_json_objects(data_dir, dataset):
            key = {
                name: record[name] if type(record.get(name)) is str else None
                for name in dataset.key
            }
            action = action_by_key.get(tuple(key.values()), "inserted")
            action_by_key.setdefault(tuple(key.values()), "repeat")
            rows.append(
                lineage
                | {"dataset": dataset.name, "vendor_name": None, "action": action}
                | key
            )
    return rows


def is_date_warning(value):
    if not isinstance(value, str):
        return value is not None
    return value.strip() not in ("", "N/A", "null", "None") and moment(value) is None


def normalize_raw_files(data_dir):
    listings, results, evaluations = normalized = [
        normalize_records(data_dir, dataset) for dataset in DATASETS
    ]
    winners = {
        result["bid_id"]: result["winner_name"]
        for result in results
        if result["bid_id"]
    }
    finding_counts = [
        (
            len({listing["bid_id"] for listing in listings} - {None, *winners})
            if winners
            else 0
        ),
        sum(
            winners.get(row["bid_id"]) not in (None, row["vendor_name"])
            for row in evaluations
            if row["awarded_flag"]
        ),
        sum(row["bid_id"] not in winners for row in evaluations),
    ]
    rows = []
    for dataset, output, finding_count in zip(DATASETS, normalized, finding_counts):
        input_count, records = len(elements(data_dir, dataset)), [
            record for _, record in load_json_objects(data_dir, dataset)
        ]
        dates = [record.get(name) for record in records for name in dataset.dates]
        rows.append(
            {
                "dataset": dataset.name,
                "input_count": input_count,
                "malformed_rows": input_count - len(records),
            }
            | {
                "duplicates_removed": len(records) - len(output),
                "output_count": len(output),
            }
            | {
                "date_warnings": sum(map(is_date_warning, dates)),
                "integrity_findings": finding_count,
            }
        )
    return rows


def stream_normalize_files(data_dir):
    return convert_fractions_to_floats(
        select_columns(row, "file_id", "record_no", "bid_id")
        | {
            "dataset": dataset.name,
            "vendor_name": row.get("vendor_name"),
            "amount": row[dataset.amount],
        }
        for dataset in DATASETS
        for row in normalize_records(data_dir, dataset)
    )
