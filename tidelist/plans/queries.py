"""Named survey jobs. Each takes ``(spark, tables_dir)`` and returns one DataFrame.

``tables_dir`` is a folder holding the survey tables as ``<name>.parquet``
(detections, sequence_records, register_taxa, database_species,
threat_assessments, common_names, site_manifest). Jobs that publish a table
write it to a fresh folder under the shared work folder
(``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelist.functions import group_label, sum_skip_null
from tidelist.operators import analysis as an
from tidelist.operators import checklist as ck
from tidelist.operators import communities as co
from tidelist.operators import detections as dt
from tidelist.operators import places as pl
from tidelist.operators import quality as qa
from tidelist.operators import stats as st
from tidelist.operators import taxonomy as tx
from tidelist.operators import variants as va
from tidelist.operators import reports as rp
from tidelist.plans.publish import Publication, publish, run_timestamp
from tidelist.plans.survey import Survey
from tidelist.plans.tables_io import materialize
from tidelist.session import new_work_dir
from tidelist.sources import deliveries as dl
from tidelist.sources.published import read_published
from tidelist.sources.sinks import write_checklist_csv
from tidelist.sources.tables import ROW_SEQ, SCHEMAS

DETECTION_COLUMNS = [f.name for f in SCHEMAS["detections"].fields]


# ---- loading -----------------------------------------------------------------


def load_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean detection table: empty strings stored as null, ``raw_aphiaid`` parsed; written by site."""
    det = Survey(spark, tables_dir).detections().select(*DETECTION_COLUMNS, "raw_aphiaid")
    return materialize(spark, det, "detections", partition_by="site")


def load_sequence_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sequence-record table with empty strings as null; orphan records kept; written."""
    return materialize(spark, Survey(spark, tables_dir).sequences, "sequence_records")


def load_register_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register with lower-cased rank and boolean habitat flags; fails on a repeated taxon number."""
    survey = Survey(spark, tables_dir)
    return materialize(spark, tx.register_snapshot(survey.register, check=False), "register")


def load_database_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database species rows of published sites, values unchanged and repeats kept."""
    return Survey(spark, tables_dir).database_rows.drop(ROW_SEQ)


def load_global_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global threat assessments keyed by exact species name."""
    return Survey(spark, tables_dir).assessments


def vernacular_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One English-then-French common-name label per taxon."""
    return Survey(spark, tables_dir).labels


# ---- taxonomy ----------------------------------------------------------------


def synonym_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed taxon numbers with the accepted number the register gives them."""
    survey = Survey(spark, tables_dir)
    return tx.synonym_map(tx.observed_taxon_ids(survey.tables.detections()), survey.register)


def accepted_taxa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted register records pointed to by observed taxa."""
    survey = Survey(spark, tables_dir)
    smap = tx.synonym_map(tx.observed_taxon_ids(survey.tables.detections()), survey.register)
    return tx.accepted_taxa(smap, survey.register)


def attach_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection paired with its sequence records on the occurrence id alone."""
    survey = Survey(spark, tables_dir)
    det = survey.detections().select(*DETECTION_COLUMNS)
    return dt.attach_sequences(det, survey.sequences)


def resolve_detection_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections with sequences and accepted taxonomy, all sites; persisted for the statistics."""
    return materialize(spark, Survey(spark, tables_dir).resolved(), "resolved", partition_by="site")


def species_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved detections at species rank with their numeric taxon id."""
    sp = dt.species_detections(Survey(spark, tables_dir).resolved())
    return sp.select(
        "site", "occurrenceID", "AphiaID", "species", "phylum", "class", "order", "family", "genus",
        "organismQuantity", "materialSampleID", "eventDate", "DNA_sequence", "target_gene",
        "pcr_primer_name_forward",
    )


def build_edna_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """eDNA species of every site with data, with genes, reads and distinct variants."""
    return dt.edna_species(Survey(spark, tables_dir).resolved())


def classify_register_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display group of every register taxon."""
    reg = Survey(spark, tables_dir).tables.register()
    return reg.select("AphiaID", group_label(F.col("phylum"), F.col("class"), F.col("order")).alias("group"))


def register_pointer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each register record's accepted-name pointer."""
    return tx.pointer_check(Survey(spark, tables_dir).tables.register())


# ---- checklists ----------------------------------------------------------------


def stacked_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database rows then eDNA rows of published sites, before merging."""
    return Survey(spark, tables_dir).stacked()


def merged_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per site and full lineage with the first known values."""
    return Survey(spark, tables_dir).merged()


def build_site_checklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published checklists of all sites; written partitioned by site."""
    return materialize(spark, Survey(spark, tables_dir).checklist(), "checklist", partition_by="site")


def checklist_database_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published checklists from database lists alone; eDNA columns empty."""
    return Survey(spark, tables_dir, include_dna=False).checklist()


def checklist_marine_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published checklists without eDNA species known to be neither marine nor brackish."""
    return Survey(spark, tables_dir, marine_only=True).checklist()


def threatened_checklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checklist rows whose category is threatened (extinct ones included)."""
    cl = Survey(spark, tables_dir).checklist()
    return cl.where(ck.is_threatened(F.col("category")))


def edna_only_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species eDNA detected at a published site that no database lists there."""
    cl = Survey(spark, tables_dir).checklist()
    return cl.where(F.col("source_dna") & ~F.col("source_obis") & ~F.col("source_gbif")).select(
        "site", "AphiaID", "species", "group", "reads", "asvs", "target_gene", "category"
    )


def database_only_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species databases record at a published site that eDNA did not detect there."""
    cl = Survey(spark, tables_dir).checklist()
    return cl.where(~F.col("source_dna") & (F.col("source_obis") | F.col("source_gbif"))).select(
        "site", "AphiaID", "species", "group", "records", "max_year", "category"
    )


def resolve_synonym_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted-name pointers followed to their end, with hops, cycles and dead ends."""
    return tx.synonym_chains(Survey(spark, tables_dir).tables.register())


# ---- occurrence statistics of published sites ------------------------------------


def _published(
    spark: SparkSession, tables_dir: str, keep_order: bool = False, sequences: bool = True, written: bool = False
) -> tuple[Survey, DataFrame]:
    """The survey and its resolved detections of published sites.

    ``written``: for jobs that read them more than once; the large join then
    runs once, and its result is read back with only the columns each use needs.
    """
    survey = Survey(spark, tables_dir)
    res = survey.resolved(published_only=True, keep_order=keep_order, sequences=sequences)
    return survey, materialize(spark, res, "resolved-published") if written else res


def sample_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct filtered volumes of each water sample per published site, truncated to integers."""
    return st.sample_volumes(_published(spark, tables_dir, sequences=False)[1])


def sample_richness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accepted species names per water sample and published site."""
    return st.sample_richness(_published(spark, tables_dir, sequences=False)[1])


def sample_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads, variants and first coordinates per sample, locality and location."""
    return st.sample_totals(_published(spark, tables_dir, keep_order=True)[1])


def sample_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample reads, variants, coordinates, volume and species count of published sites."""
    _, res = _published(spark, tables_dir, keep_order=True, written=True)
    return st.sample_stats(st.sample_totals(res), st.sample_volumes(res), st.sample_richness(res))


def site_dna_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total reads and distinct variants of every published site."""
    survey, res = _published(spark, tables_dir)
    return st.site_dna_stats(res, survey.manifest)


def marker_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads, species and variants per forward primer at each published site."""
    return st.marker_stats(_published(spark, tables_dir)[1])


def family_marker_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads per accepted family and forward primer at each published site."""
    return st.family_marker_reads(_published(spark, tables_dir)[1])


# ---- checklist statistics ----------------------------------------------------------


def threatened_db_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threatened species known from databases per site and category."""
    return st.threatened_db_counts(Survey(spark, tables_dir).checklist())


def threatened_edna_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threatened species detected by eDNA per site and category."""
    return st.threatened_edna_counts(Survey(spark, tables_dir).checklist())


def redlist_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database and eDNA threatened counts per site and category, with their ratio."""
    cl = Survey(spark, tables_dir).checklist()
    return st.redlist_stats(st.threatened_db_counts(cl), st.threatened_edna_counts(cl))


def group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checklist rows per display group at each published site."""
    return st.group_counts(Survey(spark, tables_dir).checklist())


def group_counts_edna(spark: SparkSession, tables_dir: str) -> DataFrame:
    """eDNA-detected checklist rows per display group at each published site."""
    return st.group_counts(Survey(spark, tables_dir).edna_checklist())


def group_counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One group-to-count map per published site, full and eDNA-only."""
    survey = Survey(spark, tables_dir)
    return st.group_counts_wide(survey.manifest, survey.checklist())


def source_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checklist rows by source at each published site."""
    survey = Survey(spark, tables_dir)
    return st.source_stats(survey.checklist(), survey.manifest)


# ---- data quality ----------------------------------------------------------------------


def manifest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published sites, sites with data, and sites with data that are not published."""
    t = Survey(spark, tables_dir).tables
    return qa.manifest_coverage(t.site_manifest(), t.detections(), t.database_species(with_order=False))


def unresolved_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of detections whose taxon id is unparsed, unknown or without accepted record; written."""
    t = Survey(spark, tables_dir).tables
    return materialize(spark, qa.unresolved_detections(t.detections(), t.register()), "unresolved")


def recover_taxa_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted taxa of quarantined detections whose name is known though their taxon number is not."""
    t = Survey(spark, tables_dir).tables
    return qa.taxa_by_name(t.detections(), t.register())


def taxonomy_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections renamed by synonym resolution, per original and accepted name."""
    return qa.taxonomy_change_audit(Survey(spark, tables_dir).resolved())


def lineage_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxa listed more than once at a site because sources disagree on lineage."""
    return qa.lineage_conflicts(Survey(spark, tables_dir).merged())


def duplicate_sequence_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections carrying more than one sequence record."""
    return qa.duplicate_sequence_records(Survey(spark, tables_dir).sequences)


def assessment_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species names with more than one global threat assessment."""
    return qa.assessment_name_conflicts(Survey(spark, tables_dir).tables.threat_assessments())


def samples_without_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and sample, detections with no sequence record and their reads."""
    survey = Survey(spark, tables_dir)
    return qa.samples_without_sequences(survey.detections(), survey.sequences)


def sequence_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence length range and counts per gene and primer."""
    return qa.sequence_length_profile(Survey(spark, tables_dir).sequences)


# ---- analyses ----------------------------------------------------------------------------


def site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per published site."""
    survey, res = _published(spark, tables_dir, written=True)
    return an.site_summary(res, survey.checklist(res), survey.manifest)


def species_site_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each taxon, the published sites where eDNA detected it and databases list it."""
    return an.species_site_incidence(Survey(spark, tables_dir).checklist())


def asv_sharing_across_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence variants detected at more than one site."""
    return an.asv_sharing_across_sites(Survey(spark, tables_dir).resolved())


def _published_species(spark: SparkSession, tables_dir: str, sequences: bool = True) -> tuple[Survey, DataFrame]:
    survey, res = _published(spark, tables_dir, sequences=sequences)
    return survey, dt.species_detections(res)


def threatened_edna_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threatened species detected by eDNA per published site, with reads and samples."""
    survey, res = _published(spark, tables_dir, written=True)
    return an.threatened_edna_detections(survey.checklist(res), dt.species_detections(res))


def marker_species_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published site, taxa detected by each exact set of primers."""
    return an.marker_species_overlap(_published_species(spark, tables_dir)[1])


def vernacular_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checklist rows with a common name per published site."""
    survey = Survey(spark, tables_dir)
    return an.vernacular_coverage(survey.checklist(), survey.manifest)


def sample_species_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads per sample and taxon at each published site."""
    return an.sample_species_reads(_published_species(spark, tables_dir)[1])


def group_read_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of eDNA reads per display group at each published site."""
    return an.group_read_share(_published(spark, tables_dir)[1])


def first_detection_per_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last eDNA detection time per taxon and published site."""
    return an.first_detection_per_species(_published_species(spark, tables_dir, sequences=False)[1])


def habitat_profile_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """eDNA species per published site by habitat flags."""
    survey = Survey(spark, tables_dir)
    return an.habitat_profile_by_site(survey.edna_species_with_flags(published_only=True))


def species_accumulation_by_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of distinct eDNA taxa per published site as samples are added in time order."""
    return an.species_accumulation_by_sample(_published_species(spark, tables_dir, sequences=False)[1])


def approx_site_asvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sequence variants per published site from HLL sketches."""
    survey, res = _published(spark, tables_dir)
    return an.approx_site_asvs(res, survey.manifest)


def approx_sample_read_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of reads per sample, per published site."""
    _, res = _published(spark, tables_dir, keep_order=True)
    return an.approx_sample_read_quantiles(st.sample_totals(res))


def approx_species_per_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct species per forward primer and published site."""
    return an.approx_species_per_marker(_published(spark, tables_dir)[1])


# ---- communities ---------------------------------------------------------------------------


def edna_survey_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each published site's eDNA species list is, by the Chao2 estimate."""
    survey, res = _published(spark, tables_dir, sequences=False, written=True)
    return co.survey_completeness(res, dt.species_detections(res), survey.manifest)


def site_species_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared eDNA species and Jaccard index of every two published sites."""
    _, res = _published(spark, tables_dir, sequences=False)
    species = materialize(spark, dt.species_detections(res).select("site", "AphiaID").distinct(), "site-species")
    return co.site_similarity(species)


def species_accumulation_by_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of distinct eDNA taxa per published site and forward primer as samples are added."""
    _, res = _published(spark, tables_dir, written=True)
    return co.accumulation_by_marker(dt.species_detections(res))


def missed_threat_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checklist species whose threat category is missing only because of how the assessment spells the name."""
    survey = Survey(spark, tables_dir)
    return co.missed_assessments(survey.checklist(), survey.assessments)


def rarefied_sample_richness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species of each water sample, and those expected among 1000 of its reads, so that samples of unlike depth compare."""
    return co.rarefied_richness(_published_species(spark, tables_dir, sequences=False)[1])


def taxonomic_read_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads and species at every rank of each published site's lineages, with subtotals."""
    return st.taxonomic_read_tree(_published(spark, tables_dir)[1])


# ---- places and times ----------------------------------------------------------------------


def isolated_species_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species records more than 1000 km away from all others of the same species, at any site."""
    return pl.isolated_records(dt.species_detections(Survey(spark, tables_dir).resolved(sequences=False)))


def sampling_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling campaigns of each published site, two weeks apart at least, and the species each one added."""
    _, res = _published(spark, tables_dir, sequences=False, written=True)
    return pl.sampling_campaigns(res, dt.species_detections(res))


def species_turnover_by_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species that each visit to a sampling place gained and lost since the visit before."""
    _, res = _published(spark, tables_dir, sequences=False, written=True)
    return pl.species_turnover(res, dt.species_detections(res))


# ---- sequence variants -----------------------------------------------------------------------


def group_similar_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The laboratory's sequence variants, grouped under their most abundant one if they differ by at most 3%."""
    rows = Survey(spark, tables_dir).tables.lab_variants().where("DNA_sequence <> ''")
    variants = rows.groupBy(F.col("DNA_sequence").alias("sequence")).agg(sum_skip_null(F.col("reads")).alias("reads"))
    return va.group_similar(variants, percent=3).withColumnRenamed("sequence", "DNA_sequence")


def consensus_variant_taxa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest taxon that all detections of a sequence variant agree on."""
    return va.consensus_taxa(Survey(spark, tables_dir).resolved())


def decontaminated_marker_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads, species and variants per forward primer at each published site without contaminants and bacteria."""
    survey, res = _published(spark, tables_dir)
    return va.marker_stats_without_contaminants(res, survey.tables.lab_variants().where("is_control"))


# ---- deliveries ------------------------------------------------------------------------------


def read_survey_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of all delivered files; detections, sequence records and database species are each written as a table."""
    files = dl.with_file_kind(spark.read.parquet(f"{tables_dir}/survey_files.parquet").select("path", "content"))
    parts = [materialize(spark, dl.delivered_rows(files, kind), f"delivered-{kind}") for kind in dl.FILE_FIELDS]
    out = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return out.select("path", "kind", "site", *[f"`{f.name}`" for f in dl.delivered_columns()])


def new_species_in_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species that delivered detections add to the eDNA list of each published site."""
    survey, res = _published(spark, tables_dir, sequences=False)
    files = dl.with_file_kind(spark.read.parquet(f"{tables_dir}/survey_files.parquet"))
    delivered = dt.clean_detections(ck.published_sites_only(dl.delivered_rows(files, "occurrence"), survey.manifest))
    named = dt.species_detections(tx.resolve_taxonomy(delivered, survey.tables.register()))
    return co.new_delivered_species(named, dt.species_detections(res), survey.tables.database_species(with_order=False))


# ---- publication -------------------------------------------------------------------------


def _export_csv(spark: SparkSession, tables_dir: str, edna_only: bool, label: str) -> DataFrame:
    pub = Publication(Survey(spark, tables_dir), run_timestamp())
    listed = pub.listed(edna_only=edna_only)
    write_checklist_csv(listed, new_work_dir(spark, label))
    return listed.select(*ck.CHECKLIST_COLUMNS, "position")


def export_site_checklist_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published site's sorted checklist written as one CSV file; rows with their file position."""
    return _export_csv(spark, tables_dir, False, "lists_full-csv")


def export_edna_checklist_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published site's eDNA-detected rows written as one sorted CSV file; rows with their position."""
    return _export_csv(spark, tables_dir, True, "lists-csv")


def publish_full_site_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON report per published site (checklist and eight statistics blocks), written.

    Returns the report heads (every block but the per-sample entries) with
    the number of sample entries each written report holds.
    """
    pub = Publication(Survey(spark, tables_dir), run_timestamp())
    pub.write_full_reports(new_work_dir(spark, "lists_full-json"))
    return rp.with_sample_counts(pub.full_heads, pub.samples)


def publish_edna_site_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One eDNA-only JSON report per published site (six statistics blocks), written.

    Returns the report heads with the number of sample entries of each report.
    """
    pub = Publication(Survey(spark, tables_dir), run_timestamp())
    pub.write_edna_reports(new_work_dir(spark, "lists-json"))
    return rp.with_sample_counts(pub.edna_heads, pub.samples)


def publish_site_reports_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reports and lists of every published site, written and read back: one row per entry of the files."""
    out = new_work_dir(spark, "published")
    publish(spark, tables_dir, out)
    return read_published(spark, out)
