"""Explicit schemas for all tables. Schemas are never inferred from files.

A *bid* is a buyer's tender, a *quote* is a vendor's offer, and L1, L2, ... are price ranks (L1 wins).
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
PERCENT = DecimalType(28, 2)


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def columns_of_type(schema: StructType, data_type: DataType) -> list[str]:
    """Return the names of the columns with the given data type, in schema order."""
    return [field.name for field in schema if field.dataType == data_type]


INGEST_METADATA = struct(seq=LONG, scraped_at=TIMESTAMP)
TECHNICAL_SELLER = struct(
    s_no=LONG,
    seller_name=STRING,
    participated_on=STRING,
    mse_mii_status=STRING,
    status=STRING,
)
FINANCIAL_SELLER = struct(
    s_no=LONG, seller_name=STRING, offered_item=STRING, total_price=DOUBLE, rank=STRING
)

PRICE_MEASURES = struct(
    l1_price=MONEY,
    l1_vs_vendor_diff=MONEY,
    l1_vs_vendor_pct=PERCENT,
    avg_quote=MONEY,
    price_spread_pct=PERCENT,
)
ANOMALY_FLAGS = struct(
    anomaly_single_vendor=BOOLEAN,
    anomaly_duplicate_price=BOOLEAN,
    anomaly_missing_rank=BOOLEAN,
    anomaly_abnormal_spread=BOOLEAN,
    anomaly_low_participation=BOOLEAN,
)


@dataclass(frozen=True, eq=False)
class Dataset:
    """One of the three datasets, with its source schema (``record``) and its reporting schema (``cleaned``)."""

    name: str
    key: tuple[str, ...]
    amount: str
    record: StructType
    cleaned: StructType

    @property
    def stored(self) -> StructType:
        """The raw table schema: ingestion sequence number and timestamp, followed by the record fields."""
        return struct(INGEST_METADATA, self.record)

    @property
    def cleaned_name(self) -> str:
        """The cleaned table name, prefixed so it can share a directory with the raw table without overwriting it."""
        return f"cleaned_{self.name}"

    @property
    def dates(self) -> list[str]:
        """The names of the timestamp columns in the cleaned schema."""
        return columns_of_type(self.cleaned, TIMESTAMP)


LISTINGS = Dataset(
    name="bid_listings",
    key=("bid_id",),
    amount="bid_value",
    record=struct(
        bid_id=STRING,
        item_category=STRING,
        department=STRING,
        buyer_name=STRING,
        quantity=STRING,
        bid_value=STRING,
        start_date=STRING,
        end_date=STRING,
        bid_status=STRING,
        bid_link=STRING,
        bid_number=STRING,
        items=STRING_ARRAY,
    ),
    cleaned=struct(
        bid_id=STRING,
        bid_number=STRING,
        item_category=STRING,
        items_count=LONG,
        department=STRING,
        ministry=STRING,
        buyer_name=STRING,
        quantity=LONG,
        bid_value=MONEY,
        bid_status=STRING,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
        bid_link=STRING,
    ),
)

RESULTS = Dataset(
    name="bid_results",
    key=("bid_id",),
    amount="awarded_value",
    record=struct(
        bid_id=STRING,
        bid_status=STRING,
        bid_validity=STRING,
        start_date=STRING,
        end_date=STRING,
        opening_date=STRING,
        contract_duration=STRING,
        ministry=STRING,
        department=STRING,
        organisation=STRING,
        office=STRING,
        technical_sellers=ArrayType(TECHNICAL_SELLER),
        financial_sellers=ArrayType(FINANCIAL_SELLER),
        winner_name=STRING,
        awarded_value=STRING,
        bid_number=STRING,
    ),
    cleaned=struct(
        bid_id=STRING,
        bid_number=STRING,
        bid_status=STRING,
        bid_validity=STRING,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
        opening_date=TIMESTAMP,
        contract_duration=STRING,
        ministry=STRING,
        department=STRING,
        organisation=STRING,
        office=STRING,
        winner_name=STRING,
        awarded_value=MONEY,
        technical_sellers_count=LONG,
        financial_sellers_count=LONG,
    ),
)

_EVALUATION = struct(
    bid_id=STRING,
    vendor_name=STRING,
    vendor_rank=STRING,
    quoted_price=MONEY,
    technically_qualified=BOOLEAN,
    financially_qualified=BOOLEAN,
    bid_status=STRING,
    remarks=STRING,
    evaluation_round=STRING,
    awarded_flag=BOOLEAN,
)
EVALUATIONS = Dataset(
    name="vendor_evaluations",
    key=("bid_id", "vendor_name"),
    amount="quoted_price",
    record=_EVALUATION,
    cleaned=_EVALUATION,
)

# Evaluations extracted from a page retain the price metrics and anomaly flags computed for that page. These can
# differ between pages of the same bid, so the cleaned schema also keeps ``seq`` to preserve arrival order.
_MEASURED_EVALUATION = struct(_EVALUATION, PRICE_MEASURES, ANOMALY_FLAGS)
MEASURED_EVALUATIONS = Dataset(
    name=EVALUATIONS.name,
    key=EVALUATIONS.key,
    amount=EVALUATIONS.amount,
    record=_MEASURED_EVALUATION,
    cleaned=struct(_MEASURED_EVALUATION, seq=LONG),
)

DATASETS = (LISTINGS, RESULTS, EVALUATIONS)
EXTRACTED_DATASETS = (LISTINGS, RESULTS, MEASURED_EVALUATIONS)

# Optional tables of an office's recurring tenders. Their rows are ordered after those of the main dataset.
RECURRING_TABLES = {
    LISTINGS: "recurring_listings",
    EVALUATIONS: "recurring_evaluations",
}

_SELLER_ROW = struct(capture_id=LONG, row_pos=INT, bid_id=STRING, seller_name=STRING)
_FILE = struct(
    file_id=LONG, written_at=TIMESTAMP, dataset=STRING, file_format=STRING, body=STRING
)

# Input table schemas. The first column of each table defines arrival order. ``records_before`` is optional: it is
# set when a very large JSON file is split across multiple rows.
TABLES = {
    **{dataset.name: dataset.stored for dataset in DATASETS},
    **{name: dataset.stored for dataset, name in RECURRING_TABLES.items()},
    "vendor_profiles": struct(
        INGEST_METADATA, vendor_id=STRING, vendor_name=STRING, contact_email=STRING
    ),
    "technical_rows": struct(
        _SELLER_ROW, participated_on=STRING, mse_mii_status=STRING, tech_status=STRING
    ),
    "financial_rows": struct(
        _SELLER_ROW, offered_item=STRING, price_text=STRING, rank_text=STRING
    ),
    "portal_pages": struct(
        page_id=LONG,
        run_id=LONG,
        captured_at=TIMESTAMP,
        page_kind=STRING,
        url=STRING,
        html=STRING,
    ),
    "export_files": struct(_FILE, records_before=INT),
    "header_synonyms": struct(
        synonym_id=LONG,
        panel=STRING,
        field_order=INT,
        field_name=STRING,
        fragment=STRING,
    ),
    "page_selectors": struct(
        selector_id=LONG,
        page_kind=STRING,
        target_name=STRING,
        try_order=INT,
        tag_name=STRING,
        attr_name=STRING,
        match_kind=STRING,
        attr_value=STRING,
    ),
}
