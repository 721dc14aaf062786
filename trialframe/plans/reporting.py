"""Resumable reporting pipeline for the tabulation, subject-level and adverse event outputs."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trialframe.plans.safety import charts, summary
from trialframe.plans.subjects.subject_level import (
    SUBJECT_LEVEL_INPUTS,
    Domains,
    build_subject_level,
    subject_level_dataset,
)
from trialframe.plans.tabulation.disposition import (
    DISPOSITION_INPUTS,
    disposition_domain,
)
from trialframe.runtime import run_concurrently, resolve_output_dir
from trialframe.sources.csv_files import read_csv_as_text, write_csv
from trialframe.sources.folders import FileSystemPath, publishing
from trialframe.sources.tables import InputColumns, read_inputs, resolve_table_path


class Report(NamedTuple):
    """A report job and its input tables. The job writes CSV to a directory named after it.

    ``run`` also materializes its result in order to return it, which the pipeline does not need. For unsorted
    outputs, ``build`` derives the same rows from the input tables so they can be written directly.
    """

    run: Callable[[SparkSession, str, str], DataFrame]
    inputs: InputColumns
    build: Callable[..., DataFrame] | None = None


REPORTS = {
    "disposition_domain": Report(disposition_domain, DISPOSITION_INPUTS),
    "subject_level_dataset": Report(
        subject_level_dataset,
        SUBJECT_LEVEL_INPUTS,
        lambda *domains: build_subject_level(Domains(*domains)),
    ),
    "ae_severity_distribution": Report(
        charts.ae_severity_distribution, charts.SEVERITY_INPUTS, charts.severity_bars
    ),
    "top_ae_forest_data": Report(
        charts.top_ae_forest_data, charts.FOREST_INPUTS, charts.forest_points
    ),
    "teae_summary": Report(
        summary.teae_summary, summary.SUMMARY_INPUTS, summary.summarise_emergent
    ),
}
_MANIFEST_SCHEMA = pa.schema(
    {
        "job": pa.string(),
        "n_rows": pa.int64(),
        "n_columns": pa.int32(),
        "location": pa.string(),
    }
)


def reporting_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    jobs: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Run ``jobs`` and return a manifest of their outputs. Each job writes a CSV directory and a log in ``logs``.

    All input schemas are validated before anything is written. A rerun on the same output directory executes
    only the jobs that did not finish or whose inputs have changed.
    """
    jobs = list(dict.fromkeys(jobs))
    if unknown_jobs := [job for job in jobs if job not in REPORTS]:
        raise ValueError(
            f"Unknown jobs {unknown_jobs}; choose from {', '.join(REPORTS)}."
        )
    run_concurrently(
        spark, lambda job: read_inputs(spark, input_dir, REPORTS[job].inputs), jobs
    )
    output_root = resolve_output_dir(spark, output_dir)
    logs = run_concurrently(
        spark, lambda job: _run_job_if_needed(spark, job, input_dir, output_root), jobs
    )
    return spark.createDataFrame(pa.Table.from_pylist(logs, _MANIFEST_SCHEMA))


def _run_job_if_needed(
    spark: SparkSession, job: str, input_dir: str, output_root: str
) -> dict[str, Any]:
    """Run a job and return its log, skipping it if it finished and its input and output fingerprints are unchanged."""
    report = REPORTS[job]
    job_dir = f"{output_root}/{job}"
    log_file = FileSystemPath(spark, f"{output_root}/logs/{job}.json")
    input_fingerprints = [
        FileSystemPath(spark, resolve_table_path(spark, input_dir, table)).fingerprint()
        for table in report.inputs
    ]
    if log_file.exists() and (output_path := FileSystemPath(spark, job_dir)).exists():
        log = json.loads(log_file.read_text())
        if log["status"] == "finished" and (log["inputs"], log["output"]) == (
            input_fingerprints,
            output_path.fingerprint(),
        ):
            return log

    log = {
        "job": job,
        "status": "failed",
        "started_at": datetime.now(timezone.utc).isoformat(),
        "inputs": input_fingerprints,
    }
    log |= {
        "application": spark.sparkContext.applicationId,
        "spark_version": spark.version,
    }
    start_time = time.monotonic()
    try:
        if report.build:
            write_csv(
                report.build(*read_inputs(spark, input_dir, report.inputs)), job_dir
            )
        else:
            report.run(spark, input_dir, output_root)
        output_df = read_csv_as_text(spark, job_dir)
        log |= {
            "n_rows": output_df.count(),
            "n_columns": len(output_df.columns),
            "location": job_dir,
        }
        log |= {
            "output": FileSystemPath(spark, job_dir).fingerprint(),
            "status": "finished",
        }
    except Exception as error:
        log["error"] = str(error)
        raise
    finally:
        log["seconds"] = round(time.monotonic() - start_time, 3)
        with publishing(spark, str(log_file)) as staging_path:
            staging_path.write_text(json.dumps(log, indent=2))
    return log
