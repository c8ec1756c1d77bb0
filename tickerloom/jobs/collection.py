"""The warehouse's vector collection, with a persistent search index updated on every upsert.

Postings and records are both keyed by ID, so updating a record reassigns it to its new cell. Each
posting stores the centroid generation used to assign it. New centroids therefore take effect
atomically in the write that reassigns all records; an earlier failure leaves the old index intact.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickerloom.functions.vectors import DIMENSIONS
from tickerloom.operators.embedding import require_dimensions
from tickerloom.operators.rows import find_new_rows
from tickerloom.operators.vector_index import (
    Codebooks,
    VectorIndex,
    quantise_vectors,
    train_codebooks,
    with_cells,
)
from tickerloom.runtime import materialize
from tickerloom.sources.tables import load_stamp
from tickerloom.sources.warehouse import Warehouse

# Retrain the centroids once the index exceeds this multiple of their training set size.
RESIZE_FACTOR = 8

log = logging.getLogger(__name__)


class VectorCollection:
    """The `chunks` table and its optional search index.

    Until `create` is called for the warehouse, there is no index and vectors have 768 dimensions.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        settings_table = warehouse.collection_settings
        settings = settings_table.read().first() if settings_table.exists() else None
        self.is_indexed = settings is not None
        self.dim = settings.dim if settings else DIMENSIONS

    @classmethod
    def create(cls, warehouse: Warehouse, dim: int = DIMENSIONS) -> "VectorCollection":
        """Create the collection and its index if they don't exist, indexing existing records."""
        collection = cls(warehouse)
        if dim < 1 or collection.is_indexed and dim != collection.dim:
            raise ValueError(
                f"the collection's vectors have {collection.dim} values, not {dim}"
            )
        if not collection.is_indexed:
            collection.dim = dim
            collection._post(
                require_dimensions(warehouse.chunks.read(), dim, allow_null=True)
            )
            settings = warehouse.spark.range(1).select(lit(dim).alias("dim"))
            warehouse.collection_settings.replace(settings)
            collection.is_indexed = True
        return collection

    def upsert(self, records: DataFrame) -> DataFrame:
        """Upsert records, one per ID, into the collection and its index, and return them.

        A single vector of the wrong dimension fails the whole batch. Records with null or invalid
        vectors are stored but never returned by a search. Retry an interrupted upsert to finish it.
        """
        validated_records = require_dimensions(records, self.dim, allow_null=True)
        upserted_records = self._warehouse.chunks.upsert(validated_records)
        if self.is_indexed:
            self._post(upserted_records)
        return upserted_records

    def search(
        self, questions: DataFrame, k: int = 15, payload: Sequence[str] = ()
    ) -> DataFrame:
        """Return the hits from `VectorIndex.search` without modifying the stored index."""
        if not self.is_indexed:
            raise ValueError("the collection has no index; create one first")
        chunks = self._warehouse.chunks
        postings = self._warehouse.postings.read()
        codebooks = self._centroids()[1] or train_codebooks(postings.limit(0), self.dim)
        index = VectorIndex(
            codebooks,
            postings,
            lambda lookup_keys: chunks.matching(lookup_keys, chunks.key),
        )
        return index.search(questions, k, payload=payload).hits

    def _centroids(self) -> tuple[int | None, Codebooks | None]:
        """Return the generation and codebooks used by the postings, or (None, None) if empty."""
        if (
            posting := self._warehouse.postings.read().select("generation").first()
        ) is None:
            return None, None
        centroids = self._warehouse.centroids.read().filter(
            col("generation") == posting.generation
        )
        return posting.generation, Codebooks.from_table(centroids.toArrow())

    def _post(self, records: DataFrame) -> None:
        warehouse = self._warehouse
        existing_postings = self._warehouse.postings.read()
        if records.isEmpty():
            return
        codes, (generation, codebooks) = (
            quantise_vectors(records, self.dim),
            self._centroids(),
        )
        size_upper_bound = (
            existing_postings.filter("cell IS NOT NULL").count() + records.count()
        )
        if codebooks is None or size_upper_bound > RESIZE_FACTOR * codebooks.n_trained:
            unchanged_codes = find_new_rows(
                existing_postings.select(codes.columns), records, ["chunk_id"]
            )
            codes = materialize(unchanged_codes.unionByName(codes), "codes")
            generation = load_stamp()
            codebooks = train_codebooks(codes, self.dim)
            log.info("trained the index's centroids on %d vectors", codebooks.n_trained)
            centroids = warehouse.spark.createDataFrame(codebooks.as_table())
            warehouse.centroids.append(
                centroids.withColumn("generation", lit(generation))
            )
        postings = with_cells(codes, codebooks).withColumn(
            "generation", lit(generation)
        )
        warehouse.postings.upsert(postings)
