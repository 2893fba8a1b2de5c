"""Dashboard outputs: KPI documents per section, and tables for the raw data explorer."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.injuries import parse_unit_columns
from sideline.operators.browse import build_page_index, paginate
from sideline.operators.cleaning import standardize_columns
from sideline.operators.kpis import compute_section_kpis
from sideline.sources.filesystem import escape_glob
from sideline.sources.versions import Version, VersionedFolder

KPI_DIMENSIONS = ("season", "league", "player_position", "injury")
LABELS_PER_DOCUMENT = 2_000


def publish_dashboard(
    raw_df: DataFrame, output_dir: str, dimensions: Sequence[str] = KPI_DIMENSIONS
) -> Version:
    """Publish the cleaned ``records``, the ``kpis``, and the same KPIs as JSON ``documents``.

    Each document is one file with one JSON object, ``{"kpis": [...]}``, small enough for a browser.
    The files are partitioned by section and page, and listed in the manifest's ``notes.documents``.
    """
    records = parse_unit_columns(standardize_columns(raw_df))
    with VersionedFolder(raw_df.sparkSession, output_dir).publish() as draft:
        draft.write_all(
            {"records": records, "kpis": compute_section_kpis(records, dimensions)}
        )
        draft.notes["documents"] = _write_documents(
            draft.table("kpis"), draft.reserve("documents")
        )
    return draft


def _write_documents(kpis: DataFrame, folder: str) -> list[str]:
    """Write each section's KPIs by descending record count and return the relative file paths."""
    paginated_df = paginate(
        kpis, [F.desc("n_records"), F.asc("label")], LABELS_PER_DOCUMENT, ["section"]
    )
    kpi_struct = F.struct("place", *kpis.drop("section").columns)
    documents_df = paginated_df.groupBy("section", "page_no").agg(
        F.sort_array(F.collect_list(kpi_struct)).alias("kpis")
    )
    documents_df.write.partitionBy("section", "page_no").json(
        folder, ignoreNullFields=False
    )
    written_df = kpis.sparkSession.read.text(
        escape_glob(folder), recursiveFileLookup=True
    )
    return sorted(
        "/".join(unquote(path).split("/")[-3:]) for path in written_df.inputFiles()
    )


def publish_pages(
    records: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str],
    output_dir: str,
    page_size: int = 50,
) -> Version:
    """Publish the sorted ``records`` with their page numbers, and an ``index`` of the pages.

    ``keys`` lists the columns that ``order`` sorts by. Each file holds a contiguous page range, so
    Parquet min/max statistics let :func:`read_page` skip nearly all files.
    """
    with VersionedFolder(records.sparkSession, output_dir).publish() as draft:
        draft.write("records", paginate(records, order, page_size))
        draft.write("index", build_page_index(draft.table("records"), keys))
    return draft


def read_page(spark: SparkSession, folder: str, page_no: int) -> DataFrame:
    """Read one page written by :func:`publish_pages`. The cost is independent of the page number."""
    records = VersionedFolder(spark, folder).current().table("records")
    return records.filter(F.col("page_no") == page_no).orderBy("place")
