"""One survey: the input tables and the derived tables every job builds on.

``Survey`` wires the operators into one lazy plan. Derived tables are built on
first use and reused by the named jobs, so a run that publishes everything
scans each input once per action, and the resolved detections (the table every
statistic reads) can be written once to shared storage and read back pruned.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelist.operators import checklist as ck
from tidelist.operators import detections as dt
from tidelist.operators import taxonomy as tx
from tidelist.sources.tables import ROW_SEQ, SurveyTables, with_long_order

RESOLVED_COLUMNS = (
    "site", "occurrenceID", "verbatimScientificName", "scientificName", "scientificNameID", "taxonRank",
    "kingdom", "phylum", "class", "order", "family", "genus", "species", "organismQuantity",
    "materialSampleID", "sampleSize", "locality", "locationID", "decimalLongitude", "decimalLatitude",
    "eventDate", "DNA_sequence", "target_gene", "pcr_primer_name_forward",
    "isMarine", "isBrackish", "isFreshwater", "isTerrestrial", "raw_aphiaid", "resolved_aphiaid",
)


class Survey:
    """Inputs and derived tables of one survey run.

    ``marine_only`` switches on the habitat filter for eDNA species;
    ``include_dna=False`` builds checklists from database lists alone.
    ``table_paths`` reads some tables from other files; ``only_sites`` (site
    names) restricts the published sites, and with them every published
    table, for per-site rebuilds. It is applied as a literal filter, which
    reaches the Parquet scans of the detection and database tables, so row
    groups of other sites are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        marine_only: bool = False,
        include_dna: bool = True,
        table_paths: dict[str, list[str]] | None = None,
        only_sites: list[str] | None = None,
    ):
        self.spark = spark
        self.tables = SurveyTables(spark, tables_dir, dict(table_paths or {}))
        self.only_sites = None if only_sites is None else sorted(set(only_sites))
        self.marine_only = marine_only
        self.include_dna = include_dna

    # ---- inputs -------------------------------------------------------------

    @cached_property
    def manifest(self) -> DataFrame:
        return self._restricted(self.tables.site_manifest())

    def _restricted(self, df: DataFrame) -> DataFrame:
        """``df`` limited to ``only_sites`` when set."""
        if self.only_sites is None:
            return df
        return df.where(F.col("site").isin(*self.only_sites))

    @cached_property
    def register(self) -> DataFrame:
        return tx.checked_register(self.tables.register())

    def detections(self, published_only: bool = False, with_order: bool = False) -> DataFrame:
        """Clean detections with ``raw_aphiaid`` (and file order if asked); optionally manifest sites only.

        Restricting to published sites happens before the sequence join, so
        unpublished sites never reach the large shuffle.
        """
        det = self.tables.detections(with_order=with_order)
        if with_order:  # one number sorts like the file order and can be aggregated by hashing
            det = with_long_order(det, "_order").drop(ROW_SEQ).withColumnRenamed("_order", ROW_SEQ)
        det = dt.clean_detections(self._restricted(det))
        if published_only:
            det = ck.published_sites_only(det, self.manifest)
        return det

    @cached_property
    def sequences(self) -> DataFrame:
        return dt.clean_sequences(self.tables.sequence_records())

    # ---- detections path ---------------------------------------------------

    def resolved(self, published_only: bool = False, keep_order: bool = False, sequences: bool = True, digests: bool = False) -> DataFrame:
        """Detections with sequences attached and accepted taxonomy (one synonym hop).

        Without ``sequences`` the large join is left out, with its three
        columns; each detection is then one row. With ``digests``,
        ``DNA_sequence`` is a short digest, for tables that only count variants,
        and names as first written (``verbatimScientificName``) are left out.
        """
        det = self.detections(published_only, with_order=keep_order)
        records = self.sequences
        if digests:
            det, records = tx.without_replaced_names(det, self.tables.register()), dt.variant_digests(records)
        with_seq = dt.attach_sequences(det, records) if sequences else det
        res = tx.resolve_taxonomy(with_seq, self.tables.register(), check=True)
        cols = [c for c in RESOLVED_COLUMNS if sequences or c not in dt.SEQUENCE_FIELDS]
        cols += [ROW_SEQ] if keep_order else []
        return res.select(*cols).drop(*["verbatimScientificName"] * digests)

    def edna_species_with_flags(self, published_only: bool = False) -> DataFrame:
        return dt.edna_species_with_flags(self.resolved(published_only))

    # ---- checklist path ----------------------------------------------------

    @cached_property
    def database_rows(self) -> DataFrame:
        """Database species of published sites, with file order."""
        return ck.published_sites_only(self._restricted(self.tables.database_species(with_order=True)), self.manifest)

    @cached_property
    def assessments(self) -> DataFrame:
        return ck.global_assessments(self.tables.threat_assessments())

    @cached_property
    def labels(self) -> DataFrame:
        return ck.vernacular_labels(self.tables.common_names(with_order=True))

    def edna_rows_for_checklist(self, resolved: DataFrame | None = None) -> DataFrame | None:
        """eDNA species rows of published sites (habitat flags kept), or None without eDNA.

        ``resolved``: the resolved detections of published sites when they are
        already built (e.g. written once for a publish run); by default they are
        computed from the inputs.
        """
        if not self.include_dna:
            return None
        if resolved is None:
            resolved = self.resolved(published_only=True, digests=True)
        rows = dt.edna_species_with_flags(resolved)
        if self.marine_only:
            rows = dt.marine_or_unknown(rows)
        return rows

    def stacked(self, resolved: DataFrame | None = None) -> DataFrame:
        return ck.stack_sources(self.database_rows, self.edna_rows_for_checklist(resolved))

    def merged(self, resolved: DataFrame | None = None) -> DataFrame:
        return ck.merge_sources(self.stacked(resolved))

    def checklist(self, resolved: DataFrame | None = None) -> DataFrame:
        """Published checklists; ``resolved`` as in :meth:`edna_rows_for_checklist`."""
        return ck.finish_checklist(self.merged(resolved), self.assessments, self.labels)

    def edna_checklist(self) -> DataFrame:
        return self.checklist().where(F.col("source_dna"))
