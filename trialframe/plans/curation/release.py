"""De-identified release of the domains for external researchers, using pseudonyms and secret per-subject date shifts.

The pseudonym and shift come from separate parts of one keyed hash (HMAC-SHA-256) of the subject ID. Each task derives
them within its partition, so the domains need no join or shuffle and skewed subjects add no cost.
"""

from __future__ import annotations

import hmac
import os
import secrets
from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    conv,
    count,
    date_add,
    datediff,
    least,
    lit,
    substring,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.dates import parse_iso_date
from trialframe.functions.numbers import is_finite
from trialframe.functions.text import non_empty
from trialframe.operators.joins import union_by_name
from trialframe.runtime import resolve_output_dir
from trialframe.sources.schemas import DOMAIN_TABLES
from trialframe.sources.tables import read_tables, write_table, write_tables

SECRET_ENV_VAR = "TRIALFRAME_RELEASE_SECRET"
WITHHELD_COLUMNS = ("record_id", "prevsubj", "aeterm", "loaded_at")
AGE_CAP = 90.0
MAX_SHIFT_DAYS = 365


@cache
def _generate_secret() -> str:
    return secrets.token_hex(32)


def derive_pseudonym_and_shift(secret: str) -> tuple[Column, Column]:
    """Return the 128-bit pseudonym for ``usubjid`` and the subject's date shift as a negative number of days."""

    # Capture the secret in a UDF closure, as a SQL literal would expose it in every query plan and event log.
    def hash_subject_ids(subject_ids: pa.Array) -> pa.Array:
        encoded = subject_ids.dictionary_encode()
        digests = [
            hmac.digest(secret.encode(), usubjid.encode(), "sha256").hex()
            for usubjid in encoded.dictionary.to_pylist()
        ]
        return pa.array(digests, pa.string()).take(encoded.indices)

    digest = arrow_udf(hash_subject_ids, "string")("usubjid")
    shift_hash = conv(substring(digest, 33, 15), 16, 10).cast("long")
    return substring(digest, 1, 32), (
        shift_hash % MAX_SHIFT_DAYS - MAX_SHIFT_DAYS
    ).cast("int")


def _parse_date_columns(df: DataFrame) -> dict[str, Column]:
    return {
        name: parse_iso_date(col(name).cast("string"))
        for name in df.columns
        if name.endswith("dtc")
    }


def _capped_age() -> Column:
    return when(is_finite("age"), least("age", lit(AGE_CAP)))


def deidentify(df: DataFrame, pseudonym: Column, shift: Column) -> DataFrame:
    """Pseudonymise subject IDs, cap ages, and replace each ``*dtc`` value with its shifted date, dropping the time."""
    replacements = {
        name: date_add(date, shift).cast("string")
        for name, date in _parse_date_columns(df).items()
    }
    if "age" in df.columns:
        replacements["age"] = coalesce(_capped_age(), "age")
    return df.withColumns({**replacements, "usubjid": pseudonym}).withColumnRenamed(
        "usubjid", "pseudonym"
    )


def build_link_table(
    domains: Sequence[DataFrame], pseudonym: Column, shift: Column
) -> DataFrame:
    """Map each subject to their pseudonym and shift, with the row count, maximum age and date range of their released data."""

    def select_age_and_date_range(df: DataFrame) -> DataFrame:
        dates = array(*_parse_date_columns(df).values()).cast("array<date>")
        age = _capped_age() if "age" in df.columns else lit(None).cast("double")
        return df.select(
            "usubjid",
            *alias_columns(age=age, first=array_min(dates), last=array_max(dates)),
        )

    aggs = alias_columns(
        n_rows=count("*"),
        max_age=F.max("age"),
        first=F.min("first"),
        last=F.max("last"),
    )
    subjects = (
        union_by_name(map(select_age_and_date_range, domains))
        .groupBy("usubjid")
        .agg(*aggs)
    )
    span_cols = alias_columns(
        first_date=date_add("first", shift), span_days=datediff("last", "first")
    )
    return subjects.select(
        "usubjid",
        *alias_columns(pseudonym=pseudonym, shift_days=shift),
        "n_rows",
        "max_age",
        *span_cols,
    )


def deidentified_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    secret: str = "",
    link_dir: str = "",
    also_withheld: Sequence[str] = (),
) -> DataFrame:
    """Write the domains with pseudonyms and shifted dates for external researchers, and return the link table.

    Pseudonyms and shifts are deterministic for a given secret. ``secret`` defaults to the environment variable
    ``TRIALFRAME_RELEASE_SECRET``, which keeps it off the command line. If neither is set, a random secret is generated
    once per process. The link table allows re-identification, so it is stored separately, in ``link_dir`` if given.

    Rows without a subject ID are dropped and partial dates are set to null. Columns outside the declared schema are
    released, so list any that could identify a subject in ``also_withheld``.
    """
    pseudonym, shift = derive_pseudonym_and_shift(
        secret or os.environ.get(SECRET_ENV_VAR) or _generate_secret()
    )
    raw_domains = read_tables(spark, input_dir, *DOMAIN_TABLES, undeclared=True)
    root = resolve_output_dir(spark, output_dir)
    domains = [
        df.filter(non_empty("usubjid")).drop(*WITHHELD_COLUMNS, *also_withheld)
        for df in raw_domains
    ]
    link_table = write_table(
        build_link_table(domains, pseudonym, shift),
        f"{link_dir or root}/deidentified_links",
    )
    deidentified = {
        table: deidentify(df, pseudonym, shift)
        for table, df in zip(DOMAIN_TABLES, domains)
    }
    write_tables(deidentified, f"{root}/deidentified_release")
    return link_table
