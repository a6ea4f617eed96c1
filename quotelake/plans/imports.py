"""Import existing datasets stored as one folder per logical date, each with a response file and a metadata file."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from quotelake.plans.bronze import land_responses
from quotelake.plans.lake import BROKEN_METADATA, DOCUMENT_REQUESTS, Lake
from quotelake.plans.silver import load_documents
from quotelake.session import run_concurrently, workspace

log = logging.getLogger(__name__)

# Default file names within each date folder.
PAYLOAD_NAME = "market.json"
METADATA_NAME = "meta.json"


@dataclass(frozen=True)
class ImportReport:
    """Summary of an import. The ``refused_responses`` and ``broken_metadata`` tables list the folders with errors."""

    rows_upserted: int
    refused: Counter[str]
    broken_metadata: int

    def __str__(self) -> str:
        errors = f"{self.refused.total()} responses refused or absent; {self.broken_metadata} without usable metadata"
        return f"{self.rows_upserted} rows upserted; {errors}"


def import_folders(
    lake: Lake, folders_df: DataFrame, run_time: datetime
) -> ImportReport:
    """Land the output of ``read_dated_files``, each response with its metadata, and load it into silver.

    Malformed or missing files are reported without blocking other folders; metadata is optional. Duplicates of a coin
    and date resolve to the latest request, with ties broken by the highest watchlist id. Raises if no rows are loaded.
    """
    with workspace(lake.spark, "import") as materialize:
        # Materialize the input so the many small files are read only once.
        folders_df = materialize(folders_df)
        landing, n_invalid = run_concurrently(
            lake.spark,
            lambda: land_responses(
                lake,
                folders_df,
                folders_df.filter("problem IS NULL"),
                fetch_key=("dt", "fetch_id"),
            ),
            lambda: lake.table(BROKEN_METADATA).upsert(
                folders_df.filter("problem IS NOT NULL")
            ),
        )
    if n_invalid:
        log.warning(
            "%d folders without usable metadata are listed in %s",
            n_invalid,
            lake.table(BROKEN_METADATA).path,
        )
    load = load_documents(
        lake.create_tables(), lake.bronze.read(landing.dates), run_time
    ).require_rows("the import")
    report = ImportReport(
        load.rows_upserted, landing.refused + load.verdicts.refused, n_invalid
    )
    log.info("%s", report)
    return report


def read_imported_rows(lake: Lake) -> DataFrame:
    """Return silver rows joined to the watchlist id and request metadata of their source document."""
    requests_df = (
        lake.table(DOCUMENT_REQUESTS)
        .read()
        .withColumnsRenamed({"dt": "date", "fetch_id": "origin_id"})
    )
    return lake.silver.read().join(requests_df, ["date", "origin_id"], "left")
