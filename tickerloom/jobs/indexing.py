"""Jobs that index stored filing sections for vector search.

Vectors are stored, and added to the collection's index if it has one, before their section is
recorded in the ledger. If a run fails in between, the section stays pending and the next run
upserts the same records by id.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickerloom.jobs.collection import VectorCollection
from tickerloom.jobs.documents import ingest_filings
from tickerloom.jobs.steps import step
from tickerloom.operators.embedding import (
    Encoder,
    require_dimensions,
    build_vector_records,
)
from tickerloom.operators.filings import (
    SECTION_KEY,
    deduplicate_sections,
    lookup_sections,
    pending_keys,
)
from tickerloom.operators.rows import drop_nulls, count_rows_per_key
from tickerloom.runtime import materialize, repartition_if_small
from tickerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexingResult:
    """The vector `records` and ledger `keys` written by an indexing run."""

    records: DataFrame
    keys: DataFrame


def upsert_vectors(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert records by id. The whole batch fails if any vector is null or of the wrong size."""
    collection = VectorCollection(warehouse)
    return collection.upsert(require_dimensions(records, collection.dim))


def _embed_and_store(
    warehouse: Warehouse, sections: DataFrame, encoder: Encoder | None
) -> DataFrame:
    collection = VectorCollection(warehouse)
    return collection.upsert(
        build_vector_records(repartition_if_small(sections), encoder, collection.dim)
    )


def index_sections(
    warehouse: Warehouse, sections: DataFrame, encoder: Encoder | None = None
) -> IndexingResult:
    """Chunk, embed and record the first section for each ticker and year not yet in the ledger."""
    valid_sections = drop_nulls(sections, *SECTION_KEY)
    return index_keys(
        warehouse,
        valid_sections,
        pending_keys(valid_sections, warehouse.index_ledger.read()),
        encoder,
    )


def index_keys(
    warehouse: Warehouse,
    sections: DataFrame,
    keys: DataFrame,
    encoder: Encoder | None = None,
) -> IndexingResult:
    """Index the sections matching `keys`, which must be distinct and not already in the ledger."""
    # Materialize so both writes use the same keys and a small lookup avoids a shuffle.
    keys = materialize(keys, "pending")
    if keys.isEmpty():
        log.info("nothing is pending")
        return IndexingResult(warehouse.chunks.read().limit(0), keys)
    records = _embed_and_store(warehouse, lookup_sections(sections, keys), encoder)
    return IndexingResult(records, warehouse.index_ledger.append(keys))


def reindex_sections(
    warehouse: Warehouse, sections: DataFrame, encoder: Encoder | None = None
) -> DataFrame:
    """Reindex all sections regardless of the ledger, e.g. after changing the encoder.

    Returns each `chunk_id` in the collection with its `outcome`: inserted, replaced or kept.
    """
    existing_ids = materialize(warehouse.chunks.read().select("chunk_id"), "stored-ids")
    records = _embed_and_store(warehouse, deduplicate_sections(sections), encoder)
    counts = count_rows_per_key(
        {"n_before": existing_ids, "n_made": records}, ["chunk_id"]
    )
    outcome = when(col("n_made") == 0, "kept").when(col("n_before") > 0, "replaced")
    return counts.select("chunk_id", outcome.otherwise("inserted").alias("outcome"))


def ingest_and_index(
    warehouse: Warehouse,
    feed: DataFrame,
    universe: DataFrame,
    run_time: datetime,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Load new sections from raw annual reports, then index all pending sections.

    Returns one row per newly indexed key: whether this run also loaded it, the number of chunks
    created, and its record count in the collection, including records from interrupted runs.
    """
    with step("filings"):
        loaded = ingest_filings(warehouse, feed, universe, run_time)
    with step("index"):
        indexed = index_sections(warehouse, warehouse.filings.read(), encoder)
    count_inputs = {
        "n_recorded": indexed.keys,
        "n_loaded": loaded,
        "n_chunks": indexed.records,
        "n_stored": warehouse.chunks.read(),
    }
    newly_loaded = (col("n_loaded") > 0).alias("newly_loaded")
    indexed_counts = count_rows_per_key(count_inputs, SECTION_KEY).filter(
        col("n_recorded") > 0
    )
    return indexed_counts.select(*SECTION_KEY, newly_loaded, "n_chunks", "n_stored")
