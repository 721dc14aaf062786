"""Declared schemas and schema validation for the input tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
NUMBER = DoubleType()
DAY = DateType()
MOMENT = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields that a site fills in on a disposition form.
FORM_COLUMNS = (
    "study",
    "patnum",
    "instance",
    "it_dsterm",
    "it_dsdecod",
    "othersp",
    "dsdtcol",
    "dstmcol",
    "it_dsstdat",
)
_FORM_FIELDS = dict.fromkeys(FORM_COLUMNS, TEXT)
_SUBJECT_FIELDS = {"studyid": TEXT, "usubjid": TEXT}

SCHEMAS = {
    "ds_raw": _build_schema(record_id=WHOLE, **_FORM_FIELDS, loaded_at=MOMENT),
    "ds_edits": _build_schema(
        edit_id=WHOLE,
        record_id=WHOLE,
        edit_type=TEXT,
        edited_at=MOMENT,
        **_FORM_FIELDS,
        loaded_at=MOMENT,
    ),
    "study_ct": _build_schema(
        codelist_code=TEXT,
        term_code=TEXT,
        term_value=TEXT,
        collected_value=TEXT,
        term_synonyms=TEXT,
    ),
    "sdtm_dm": _build_schema(
        record_id=WHOLE,
        studyid=TEXT,
        domain=TEXT,
        usubjid=TEXT,
        age=NUMBER,
        sex=TEXT,
        arm=TEXT,
        prevsubj=TEXT,
        loaded_at=MOMENT,
    ),
    "sdtm_ex": _build_schema(
        **_SUBJECT_FIELDS,
        exseq=WHOLE,
        extrt=TEXT,
        exdose=NUMBER,
        exstdtc=TEXT,
        exendtc=TEXT,
        loaded_at=MOMENT,
    ),
    "sdtm_vs": _build_schema(
        **_SUBJECT_FIELDS,
        vsseq=WHOLE,
        vstestcd=TEXT,
        visit=TEXT,
        vsstresc=TEXT,
        vsstresn=NUMBER,
        vsdtc=TEXT,
        loaded_at=MOMENT,
    ),
    "sdtm_ae": _build_schema(
        **_SUBJECT_FIELDS,
        aeseq=WHOLE,
        aeterm=TEXT,
        aedecod=TEXT,
        aesev=TEXT,
        aeser=TEXT,
        aestdtc=TEXT,
        aeendtc=TEXT,
        loaded_at=MOMENT,
    ),
    "sdtm_ds": _build_schema(
        **_SUBJECT_FIELDS,
        dsseq=WHOLE,
        dsdecod=TEXT,
        dscat=TEXT,
        dsstdtc=TEXT,
        loaded_at=MOMENT,
    ),
    "adae": _build_schema(
        **_SUBJECT_FIELDS,
        aeseq=WHOLE,
        trt01a=TEXT,
        trtemfl=TEXT,
        aeterm=TEXT,
        aedecod=TEXT,
        aesoc=TEXT,
        aesev=TEXT,
        aeser=TEXT,
        astdt=DAY,
        loaded_at=MOMENT,
    ),
    "adsl": _build_schema(
        usubjid=TEXT, studyid=TEXT, siteid=TEXT, trt01a=TEXT, age=NUMBER, sex=TEXT
    ),
}


@dataclass(frozen=True)
class EventDomain:
    """An SDTM domain of dated records, with the names of its sequence and date columns."""

    table: str
    sequence: str
    start: str
    end: str | None = None

    @property
    def dates(self) -> list[str]:
        return [name for name in (self.start, self.end) if name]


EVENT_DOMAINS = (
    EventDomain("sdtm_ex", "exseq", "exstdtc", "exendtc"),
    EventDomain("sdtm_vs", "vsseq", "vsdtc"),
    EventDomain("sdtm_ae", "aeseq", "aestdtc", "aeendtc"),
    EventDomain("sdtm_ds", "dsseq", "dsstdtc"),
)
DOMAIN_TABLES = ("sdtm_dm", *(domain.table for domain in EVENT_DOMAINS))

# Source types that the Parquet reader converts losslessly to the declared type.
_COMPATIBLE_TYPES = {
    WHOLE: (ByteType(), ShortType(), IntegerType()),
    NUMBER: (IntegerType(), FloatType()),
    MOMENT: (TimestampType(),),
}


def delivery_name(column: str) -> str:
    """Convert a column name to the form used in EDC systems and source files: ``it_dsterm`` becomes ``IT.DSTERM``."""
    return f"IT.{column[3:].upper()}" if column.startswith("it_") else column.upper()


def normalize_column_name(column: str) -> str:
    """Convert a source column name to the library's internal form: ``IT.DSTERM`` becomes ``it_dsterm``."""
    return column.lower().replace(".", "_")


def get_declared_schema(
    table: str, columns: Collection[str] | None = None
) -> StructType:
    """Return the declared schema of ``table`` (empty if it has none), optionally restricted to ``columns``."""
    return StructType(
        [
            field
            for field in SCHEMAS.get(table, ())
            if columns is None or field.name in columns
        ]
    )


def resolve_schema(
    table: str, declared_schema: StructType, source_schema: StructType
) -> StructType:
    """Return ``declared_schema`` with the source column names, or raise one ``SchemaError`` listing all mismatches."""
    source_fields = {
        normalize_column_name(field.name): field for field in source_schema
    }
    errors = []
    for field in declared_schema:
        if field.name not in source_fields:
            errors.append(f"column {field.name} is missing")
        elif (dtype := source_fields[field.name].dataType) not in (
            field.dataType,
            *_COMPATIBLE_TYPES.get(field.dataType, ()),
        ):
            errors.append(
                f"column {field.name} is {dtype.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"Table {table} does not fit its schema: {'; '.join(errors)}."
        )
    return _build_schema(
        **{source_fields[field.name].name: field.dataType for field in declared_schema}
    )
