"""Read and write the evaluation report saved with every model."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from placetag.sources.storage import Storage

log = logging.getLogger(__name__)

REPORT_FILE = "held_out_report.json"


def write_report(
    spark: SparkSession, model_folder: str, metrics: Mapping[str, Any]
) -> None:
    """Log a model's held-out metrics and save them as JSON in the model folder."""
    log.info("Model %s on held-out data: %s", model_folder, dict(metrics))
    Storage(spark).write_text(
        f"{model_folder}/{REPORT_FILE}", json.dumps(dict(metrics))
    )


def read_report(spark: SparkSession, model_folder: str) -> dict[str, Any]:
    return json.loads(Storage(spark).read_text(f"{model_folder}/{REPORT_FILE}"))
