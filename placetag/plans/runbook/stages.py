"""Run the end-to-end pipeline (land, prepare, tag, export, load), reconciling row counts between stages."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placetag.functions.periods import SOURCE_PREFIX, month_file_name, period_range
from placetag.model import DICTIONARIES, MESSAGES_SCHEMA
from placetag.operators.gazetteer import filter_by_countries
from placetag.plans.gazetteer.prepare import publish_normalized
from placetag.plans.runbook.counts import Counts, count_by_period, reconcile
from placetag.plans.runbook.export import run_export_job
from placetag.plans.runbook.ingest import land_monthly_tables
from placetag.plans.runbook.load import run_load_job
from placetag.plans.study import STUDY_MONTHS, Study
from placetag.plans.tagging.jobs import load_delimited_resolver
from placetag.session import content_digest, new_work_folder, create_small_df
from placetag.sources.csv_files import LOSSLESS_WRITE, read_lossless
from placetag.sources.database import Database
from placetag.sources.export_files import MONTH, ExportFolder
from placetag.sources.storage import Storage
from placetag.sources.stored_tables import MonthlyTable

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "period string, landed_rows bigint, tagged_rows bigint, unresolved_rows bigint, "
    "exported_rows bigint, loaded_rows bigint"
)


@dataclass(frozen=True)
class Runbook:
    """A resumable pipeline run that stores its files and progress in ``work_folder``.

    source: the messages, or the database that holds the monthly tables.
    gazetteer, countries: the raw dictionaries, and the country list to filter them by.
    target: the database to load into; if omitted, the export is loaded into a `MonthlyTable` in the work folder.
    """

    source: DataFrame | Database
    gazetteer: DataFrame
    countries: DataFrame
    first: str
    last: str
    work_folder: str
    target: Database | None = None

    @property
    def spark(self) -> SparkSession:
        return self.gazetteer.sparkSession

    @property
    def periods(self) -> list[str]:
        return period_range(self.first, self.last)

    @cached_property
    def _inputs(self) -> dict[str, object]:
        """The input fingerprint, which must be unchanged for a run to resume."""
        countries_digest = content_digest(self.countries.select("country").distinct())
        return {
            "months": self.periods,
            "countries": countries_digest,
            "dictionaries": content_digest(self.gazetteer),
        }

    def run(self) -> DataFrame:
        """Run the stages that have not finished yet, and return each month's row counts."""
        landed = self._once("land", self.land)
        self._once("prepare", self.prepare)
        tagged = self._once("tag", self.tag)
        exported = self._once("export", self.export, expected=tagged)
        loaded = self._once("load", self.load, expected=exported)
        unresolved = {
            period: count - tagged.get(period, 0) for period, count in landed.items()
        }
        columns = (landed, tagged, unresolved, exported, loaded)
        report = [
            (period, *(counts.get(period, 0) for counts in columns))
            for period in self.periods
        ]
        return create_small_df(self.spark, report, REPORT_SCHEMA)

    def land(self) -> Counts:
        if isinstance(self.source, Database):
            landed = land_monthly_tables(
                self.source, self._folder("landed"), self.periods
            )
            return {
                period: landed.get(month_file_name(SOURCE_PREFIX, period), 0)
                for period in self.periods
            }
        messages = self.source.where(col("period").isin(*self.periods))
        storage = Storage(self.spark)
        if not storage.exists(self._folder("landed")):
            # Only the next stage reads this output, so leave each month as part files that it can read in parallel.
            with storage.staging(self.work_folder) as staging:
                writer = messages.withColumn("month", col("period")).write.partitionBy(
                    "month"
                )
                writer.options(**LOSSLESS_WRITE).csv(f"{staging}/landed", header=True)
                storage.move(f"{staging}/landed", self._folder("landed"))
        landed = count_by_period(self._landed_rows())
        reconcile("land", count_by_period(messages), landed)
        return landed

    def prepare(self) -> Counts:
        filtered = filter_by_countries(self.gazetteer, self.countries)
        publish_normalized(filtered, DICTIONARIES, self._folder("dictionaries"))
        return {}

    def tag(self) -> Counts:
        resolver = load_delimited_resolver(self.spark, self._folder("dictionaries"))
        table = self._table("tagged")
        table.replace(
            resolver.tag(self._landed_rows()), self.periods, finished=self.periods
        )
        return count_by_period(table.read())

    def export(self) -> Counts:
        files = run_export_job(
            self.spark,
            self._folder("tagged"),
            self._folder("export"),
            self.first,
            self.last,
        )
        return dict(files.select("period", "row_count").collect())

    def load(self) -> Counts:
        if self.target is not None:
            return run_load_job(self.target, self._folder("export"), self.periods)
        table = self._table("loaded")
        table.replace(
            ExportFolder(self.spark, self._folder("export"))
            .read(self.periods)
            .drop(MONTH),
            self.periods,
        )
        return count_by_period(table.read())

    def _once(
        self, name: str, stage: Callable[[], Counts], expected: Counts | None = None
    ) -> Counts:
        """Run a stage unless its completion marker exists. Stages are idempotent, so interrupting one is safe."""
        storage = Storage(self.spark)
        marker_path = self._folder(f"receipts/{name}.json")
        if storage.exists(marker_path):
            marker = json.loads(storage.read_text(marker_path))
            if changed := [
                key for key, value in self._inputs.items() if marker.get(key) != value
            ]:
                raise ValueError(
                    f"{self.work_folder} holds a run for other {' and '.join(changed)}"
                )
            log.info("Stage %s has already finished", name)
            return marker["counts"]
        log.info("Running stage %s", name)
        counts = stage()
        if expected is not None:
            reconcile(name, expected, counts)
        storage.write_text(marker_path, json.dumps({**self._inputs, "counts": counts}))
        return counts

    def _folder(self, name: str) -> str:
        return f"{self.work_folder}/{name}"

    def _table(self, name: str) -> MonthlyTable:
        return MonthlyTable(self.spark, self._folder(name))

    def _landed_rows(self) -> DataFrame:
        schema = (
            MESSAGES_SCHEMA if isinstance(self.source, Database) else self.source.schema
        )
        paths = [
            month.path for month in Storage(self.spark).entries(self._folder("landed"))
        ]
        return read_lossless(self.spark, paths, schema, header=True)


def run_all_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline for the study's months and return row counts per month and stage."""
    study = Study(spark, sf_dir)
    return Runbook(
        study.messages,
        study.gazetteer,
        study.countries,
        *STUDY_MONTHS,
        new_work_folder(spark, "run"),
    ).run()
