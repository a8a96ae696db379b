"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is one self-contained statement over the input tables registered
as views under their own names (detections, sequence_records, register_taxa,
database_species, threat_assessments, common_names, site_manifest). The tests
run them with DuckDB and compare the Spark results row for row. They are
written independently of the Spark operators, as a second statement of the
same rules; file order is taken as DuckDB's scan order (``row_number() OVER ()``).
"""

from __future__ import annotations

_PREFIX_LEN = len("urn:lsid:marinespecies.org:taxname:")


def _taxon_id(x: str) -> str:
    """SQL text: the LSID prefix removed once, the rest read as a 64-bit integer, else null."""
    rest = (
        f"(CASE WHEN strpos({x}, 'urn:lsid:marinespecies.org:taxname:') > 0 "
        f"THEN substr({x}, 1, strpos({x}, 'urn:lsid:marinespecies.org:taxname:') - 1) "
        f"|| substr({x}, strpos({x}, 'urn:lsid:marinespecies.org:taxname:') + {_PREFIX_LEN}) ELSE {x} END)"
    )
    digits = f"regexp_extract({rest}, '^\\s*([+-]?[0-9]+)\\s*$', 1)"
    return f"(CASE WHEN length({digits}) > 0 THEN TRY_CAST({digits} AS BIGINT) END)"


_SUM_NA = "CAST(CASE WHEN count({x}) = count(*) THEN coalesce(sum({x}), 0) END AS BIGINT)"
_NDISTINCT_NA = "CAST(count(DISTINCT {x}) + max(CASE WHEN {x} IS NULL THEN 1 ELSE 0 END) AS BIGINT)"


def _sum_na(x: str) -> str:
    return _SUM_NA.format(x=x)


def _nd_na(x: str) -> str:
    return _NDISTINCT_NA.format(x=x)


_GROUP_CASE = """CASE
  WHEN "class" IN ('Actinopteri', 'Cladistii', 'Coelacanthi', 'Elasmobranchii', 'Holocephali', 'Myxini', 'Petromyzonti', 'Teleostei') THEN 'fish'
  WHEN "order" IN ('Testudines') THEN 'turtles'
  WHEN "class" IN ('Mammalia') THEN 'mammals'
  WHEN "class" IN ('Aves') THEN 'birds'
  WHEN "class" IN ('Amphibia') THEN 'amphibians'
  WHEN phylum IN ('Mollusca') THEN 'molluscs'
  WHEN phylum IN ('Chlorophyta', 'Haptophyta', 'Rhodophyta', 'Ochrophyta', 'Bacillariophyta') THEN 'algae'
  WHEN phylum IN ('Porifera') THEN 'sponges'
  WHEN phylum IN ('Cnidaria', 'Ctenophora') THEN 'cnidarians'
  WHEN phylum IN ('Cercozoa', 'Amoebozoa', 'Myzozoa') THEN 'unicellular'
  WHEN phylum IN ('Ascomycota', 'Oomycota') THEN 'fungi'
  WHEN phylum IN ('Nemertea', 'Gnathostomulida', 'Annelida') THEN 'worms'
  WHEN phylum IN ('Bryozoa') THEN 'moss animals'
  WHEN phylum IN ('Phoronida') THEN 'horseshoe worms'
  WHEN phylum IN ('Echinodermata') THEN 'echinoderms'
  WHEN "class" IN ('Copepoda') THEN 'copepods'
  WHEN "class" IN ('Malacostraca', 'Thecostraca', 'Branchiopoda') THEN 'crustaceans'
  WHEN phylum IN ('Chaetognatha') THEN 'arrow worms'
  WHEN "class" IN ('Ascidiacea') THEN 'sea squirts'
END"""

_THREATENED = "('CR', 'EN', 'EW', 'EX', 'VU')"

_DET = f"""det AS (
  SELECT row_number() OVER () AS rn,
    NULLIF(occurrenceID, '') AS occurrenceID, NULLIF(site, '') AS site,
    NULLIF(scientificName, '') AS scientificName, NULLIF(scientificNameID, '') AS scientificNameID,
    NULLIF(taxonRank, '') AS taxonRank, NULLIF(kingdom, '') AS kingdom, NULLIF(phylum, '') AS phylum,
    NULLIF("class", '') AS "class", NULLIF("order", '') AS "order", NULLIF(family, '') AS family,
    NULLIF(genus, '') AS genus, organismQuantity, NULLIF(materialSampleID, '') AS materialSampleID,
    sampleSize, NULLIF(locality, '') AS locality, NULLIF(locationID, '') AS locationID,
    decimalLongitude, decimalLatitude, eventDate, NULLIF(identificationRemarks, '') AS identificationRemarks,
    {_taxon_id("NULLIF(scientificNameID, '')")} AS raw_aphiaid
  FROM detections
)"""

_SEQ = """seqs AS (
  SELECT NULLIF(occurrenceID, '') AS occurrenceID, NULLIF(DNA_sequence, '') AS DNA_sequence,
    NULLIF(target_gene, '') AS target_gene, NULLIF(pcr_primer_name_forward, '') AS pcr_primer_name_forward
  FROM sequence_records
)"""

_ACC = """reg AS (
  SELECT AphiaID, valid_AphiaID, NULLIF(scientificname, '') AS scientificname, NULLIF(lsid, '') AS lsid,
    NULLIF(rank, '') AS rank, NULLIF(kingdom, '') AS kingdom, NULLIF(phylum, '') AS phylum,
    NULLIF("class", '') AS "class", NULLIF("order", '') AS "order", NULLIF(family, '') AS family,
    NULLIF(genus, '') AS genus, isMarine, isBrackish, isFreshwater, isTerrestrial
  FROM register_taxa
),
acc AS (
  SELECT s.AphiaID AS raw_aphiaid, a.scientificname, a.lsid, lower(a.rank) AS rnk, a.kingdom, a.phylum,
    a."class", a."order", a.family, a.genus,
    CASE a.isMarine WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS isMarine,
    CASE a.isBrackish WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS isBrackish,
    CASE a.isFreshwater WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS isFreshwater,
    CASE a.isTerrestrial WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS isTerrestrial
  FROM reg s JOIN reg a ON a.AphiaID = s.valid_AphiaID
)"""


def _pick(col: str, acc_col: str | None = None) -> str:
    return f'CASE WHEN a.raw_aphiaid IS NOT NULL THEN a.{acc_col or col} ELSE d.{col} END AS {col}'


_RESOLVED = f"""{_DET},
{_SEQ},
{_ACC},
res0 AS (
  SELECT d.rn, d.site, d.occurrenceID, d.scientificName AS verbatimScientificName,
    {_pick("scientificName", "scientificname")}, {_pick("scientificNameID", "lsid")}, {_pick("taxonRank", "rnk")},
    {_pick("kingdom")}, {_pick("phylum")}, {_pick('"class"')}, {_pick('"order"')}, {_pick("family")}, {_pick("genus")},
    d.organismQuantity, d.materialSampleID, d.sampleSize, d.locality, d.locationID,
    d.decimalLongitude, d.decimalLatitude, d.eventDate,
    s.DNA_sequence, s.target_gene, s.pcr_primer_name_forward,
    a.isMarine, a.isBrackish, a.isFreshwater, a.isTerrestrial, d.raw_aphiaid
  FROM det d
  LEFT JOIN seqs s ON d.occurrenceID IS NOT DISTINCT FROM s.occurrenceID
  LEFT JOIN acc a ON a.raw_aphiaid = d.raw_aphiaid
),
res AS (
  SELECT *, CASE WHEN taxonRank = 'species' THEN scientificName END AS species,
    {_taxon_id("scientificNameID")} AS resolved_aphiaid
  FROM res0
),
pub AS (SELECT * FROM res WHERE site IN (SELECT site FROM site_manifest))"""

_SPECIES_ROWS = """sp AS (
  SELECT site, occurrenceID, TRY_CAST(NULLIF(regexp_extract(scientificNameID, '[0-9]+', 0), '') AS BIGINT) AS AphiaID,
    scientificName AS species, phylum, "class", "order", family, genus, organismQuantity, materialSampleID,
    eventDate, DNA_sequence, target_gene, pcr_primer_name_forward,
    isMarine, isBrackish, isFreshwater, isTerrestrial
  FROM {src} WHERE taxonRank = 'species'
)"""

_EDNA_FLAGGED = f"""edna_f AS (
  SELECT site, AphiaID, phylum, "class", "order", family, genus, species,
    isMarine, isBrackish, isFreshwater, isTerrestrial,
    coalesce(array_to_string(list_sort(list_distinct(list(target_gene) FILTER (WHERE target_gene IS NOT NULL))), ';'), '') AS target_gene,
    {_sum_na("organismQuantity")} AS reads,
    {_nd_na("DNA_sequence")} AS asvs,
    TRUE AS source_dna
  FROM sp
  GROUP BY site, AphiaID, phylum, "class", "order", family, genus, species,
    isMarine, isBrackish, isFreshwater, isTerrestrial
)"""


def _flag_code(c: str) -> str:
    return f"(CASE WHEN {c} = FALSE THEN 0 WHEN {c} THEN 1 ELSE 2 END)"


_EDNA_CODE = (
    f"({_flag_code('isMarine')} * 27 + {_flag_code('isBrackish')} * 9 + "
    f"{_flag_code('isFreshwater')} * 3 + {_flag_code('isTerrestrial')})"
)


def _checklist(edna_filter: str = "TRUE", include_dna: bool = True) -> str:
    """CTE chain from the resolved rows to ``cl``, the published checklist."""
    dna_part = f"""
  UNION ALL
  SELECT 'dna', site, AphiaID, phylum, "class", "order", family, genus, species,
    NULL::BIGINT, NULL::INTEGER, NULL::BOOLEAN, NULL::BOOLEAN, target_gene, reads, asvs, source_dna,
    CAST(4611686018427387904 + {_EDNA_CODE} AS BIGINT)
  FROM edna_f WHERE site IN (SELECT site FROM site_manifest) AND ({edna_filter})""" if include_dna else ""
    return f"""{_RESOLVED},
{_SPECIES_ROWS.format(src="res")},
{_EDNA_FLAGGED},
db AS (SELECT row_number() OVER () AS rn, * FROM database_species),
stack AS (
  SELECT 'db' AS source, site, AphiaID, phylum, "class", "order", family, genus, species,
    records, max_year, obis, gbif, NULL::VARCHAR AS target_gene, NULL::BIGINT AS reads, NULL::BIGINT AS asvs,
    NULL::BOOLEAN AS source_dna, CAST(rn AS BIGINT) AS seq
  FROM db WHERE site IN (SELECT site FROM site_manifest){dna_part}
),
merged AS (
  SELECT site, AphiaID, phylum, "class", "order", family, genus, species,
    first(records ORDER BY seq) FILTER (WHERE records IS NOT NULL) AS records,
    first(reads ORDER BY seq) FILTER (WHERE reads IS NOT NULL) AS reads,
    first(asvs ORDER BY seq) FILTER (WHERE asvs IS NOT NULL) AS asvs,
    first(max_year ORDER BY seq) FILTER (WHERE max_year IS NOT NULL) AS max_year,
    first(target_gene ORDER BY seq) FILTER (WHERE target_gene IS NOT NULL) AS target_gene,
    first(obis ORDER BY seq) FILTER (WHERE obis IS NOT NULL) AS source_obis,
    first(gbif ORDER BY seq) FILTER (WHERE gbif IS NOT NULL) AS source_gbif,
    first(source_dna ORDER BY seq) FILTER (WHERE source_dna IS NOT NULL) AS source_dna
  FROM stack
  GROUP BY site, AphiaID, phylum, "class", "order", family, genus, species
),
ga AS (
  SELECT scientific_name AS species, category, category AS redlist_category
  FROM threat_assessments WHERE population IS NULL
),
cn AS (SELECT row_number() OVER () AS rn, * FROM common_names),
cn_first AS (
  SELECT {_taxon_id("taxonID")} AS AphiaID, language, first(vernacularName ORDER BY rn) AS name
  FROM cn
  WHERE language IN ('ENG', 'FRA') AND vernacularName IS NOT NULL AND vernacularName <> ''
    AND {_taxon_id("taxonID")} IS NOT NULL
  GROUP BY 1, 2
),
labels AS (
  SELECT AphiaID, string_agg(name, ', ' ORDER BY language) AS vernacular FROM cn_first GROUP BY AphiaID
),
cl0 AS (
  SELECT m.site, m.AphiaID, m.phylum, m."class", m."order", m.family, m.genus, m.species,
    m.records, m.reads, m.asvs, m.max_year, m.target_gene,
    coalesce(m.source_obis, FALSE) AS source_obis, coalesce(m.source_gbif, FALSE) AS source_gbif,
    coalesce(m.source_dna, FALSE) AS source_dna, g.category, g.redlist_category, l.vernacular
  FROM merged m
  LEFT JOIN ga g ON g.species = m.species
  LEFT JOIN labels l ON l.AphiaID = m.AphiaID
),
cl AS (SELECT *, {_GROUP_CASE} AS "group" FROM cl0)"""


_CL_COLUMNS = """site, AphiaID, phylum, "class", "order", family, genus, species, records, reads, asvs, max_year,
  target_gene, source_obis, source_gbif, source_dna, category, redlist_category, vernacular, "group\""""

LOAD_DETECTIONS = f"""WITH {_DET}
SELECT occurrenceID, site, scientificName, scientificNameID, taxonRank, kingdom, phylum, "class", "order",
  family, genus, organismQuantity, materialSampleID, sampleSize, locality, locationID, decimalLongitude,
  decimalLatitude, eventDate, identificationRemarks, raw_aphiaid
FROM det"""

LOAD_SEQUENCE_RECORDS = f"""WITH {_SEQ} SELECT * FROM seqs"""

LOAD_REGISTER_SNAPSHOT = """SELECT AphiaID, valid_AphiaID, scientificname, lsid, rank, lower(rank) AS rank_lc,
  kingdom, phylum, "class", "order", family, genus,
  CASE isMarine WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS marine,
  CASE isBrackish WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS brackish,
  CASE isFreshwater WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS freshwater,
  CASE isTerrestrial WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS terrestrial
FROM register_taxa"""

LOAD_DATABASE_SPECIES = """SELECT site, AphiaID, phylum, "class", "order", family, genus, species, records,
  max_year, obis, gbif
FROM database_species WHERE site IN (SELECT site FROM site_manifest)"""

LOAD_GLOBAL_ASSESSMENTS = """SELECT scientific_name AS species, category, category AS redlist_category
FROM threat_assessments WHERE population IS NULL"""

VERNACULAR_LABELS = f"""WITH cn AS (SELECT row_number() OVER () AS rn, * FROM common_names),
cn_first AS (
  SELECT {_taxon_id("taxonID")} AS AphiaID, language, first(vernacularName ORDER BY rn) AS name
  FROM cn
  WHERE language IN ('ENG', 'FRA') AND vernacularName IS NOT NULL AND vernacularName <> ''
    AND {_taxon_id("taxonID")} IS NOT NULL
  GROUP BY 1, 2
)
SELECT AphiaID, string_agg(name, ', ' ORDER BY language) AS vernacular FROM cn_first GROUP BY AphiaID"""

SYNONYM_MAP = f"""SELECT DISTINCT r.AphiaID AS raw_aphiaid, r.valid_AphiaID AS valid_aphiaid
FROM register_taxa r
WHERE r.AphiaID IN (SELECT {_taxon_id("NULLIF(scientificNameID, '')")} FROM detections)"""

ACCEPTED_TAXA = f"""WITH smap AS ({SYNONYM_MAP})
SELECT AphiaID AS valid_aphiaid, scientificname AS scientificName, lsid AS scientificNameID,
  lower(rank) AS taxonRank, kingdom, phylum, "class", "order", family, genus,
  CASE isMarine WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS isMarine,
  CASE isBrackish WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS isBrackish,
  CASE isFreshwater WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS isFreshwater,
  CASE isTerrestrial WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS isTerrestrial
FROM register_taxa WHERE AphiaID IN (SELECT valid_aphiaid FROM smap WHERE valid_aphiaid IS NOT NULL)"""

ATTACH_SEQUENCES = f"""WITH {_DET}, {_SEQ}
SELECT d.occurrenceID, d.site, d.scientificName, d.scientificNameID, d.taxonRank, d.kingdom, d.phylum,
  d."class", d."order", d.family, d.genus, d.organismQuantity, d.materialSampleID, d.sampleSize, d.locality,
  d.locationID, d.decimalLongitude, d.decimalLatitude, d.eventDate, d.identificationRemarks,
  s.DNA_sequence, s.target_gene, s.pcr_primer_name_forward
FROM det d LEFT JOIN seqs s ON d.occurrenceID IS NOT DISTINCT FROM s.occurrenceID"""

RESOLVE_DETECTION_TAXONOMY = f"""WITH {_RESOLVED}
SELECT site, occurrenceID, verbatimScientificName, scientificName, scientificNameID, taxonRank, kingdom,
  phylum, "class", "order", family, genus, species, organismQuantity, materialSampleID, sampleSize, locality,
  locationID, decimalLongitude, decimalLatitude, eventDate, DNA_sequence, target_gene,
  pcr_primer_name_forward, isMarine, isBrackish, isFreshwater, isTerrestrial, raw_aphiaid, resolved_aphiaid
FROM res"""

SPECIES_DETECTIONS = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="res")}
SELECT site, occurrenceID, AphiaID, species, phylum, "class", "order", family, genus, organismQuantity,
  materialSampleID, eventDate, DNA_sequence, target_gene, pcr_primer_name_forward
FROM sp"""

BUILD_EDNA_SPECIES = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="res")}, {_EDNA_FLAGGED}
SELECT site, AphiaID, phylum, "class", "order", family, genus, species, target_gene, reads, asvs, source_dna
FROM edna_f"""

CLASSIFY_REGISTER_GROUPS = f"""SELECT AphiaID, {_GROUP_CASE} AS "group" FROM register_taxa"""

REGISTER_POINTER_CHECK = """SELECT r.AphiaID, r.valid_AphiaID,
  CASE WHEN r.valid_AphiaID IS NULL THEN 'missing'
       WHEN t.AphiaID IS NULL THEN 'dangling'
       WHEN r.valid_AphiaID = r.AphiaID THEN 'accepted'
       WHEN t.valid_AphiaID IS DISTINCT FROM t.AphiaID THEN 'chain'
       ELSE 'synonym' END AS status
FROM register_taxa r LEFT JOIN register_taxa t ON t.AphiaID = r.valid_AphiaID"""

MERGED_SOURCES = f"""WITH {_checklist()}
SELECT site, AphiaID, phylum, "class", "order", family, genus, species, records, reads, asvs, max_year,
  target_gene, source_obis, source_gbif, source_dna
FROM merged"""

BUILD_SITE_CHECKLISTS = f"""WITH {_checklist()} SELECT {_CL_COLUMNS} FROM cl"""

CHECKLIST_MARINE_ONLY = f"""WITH {_checklist("NOT (isMarine IS NOT DISTINCT FROM FALSE AND isBrackish IS NOT DISTINCT FROM FALSE)")}
SELECT {_CL_COLUMNS} FROM cl"""

CHECKLIST_DATABASE_ONLY = f"""WITH {_checklist(include_dna=False)} SELECT {_CL_COLUMNS} FROM cl"""

THREATENED_CHECKLIST = f"""WITH {_checklist()} SELECT {_CL_COLUMNS} FROM cl WHERE category IN {_THREATENED}"""

EDNA_ONLY_SPECIES = f"""WITH {_checklist()}
SELECT site, AphiaID, species, "group", reads, asvs, target_gene, category
FROM cl WHERE source_dna AND NOT source_obis AND NOT source_gbif"""

DATABASE_ONLY_SPECIES = f"""WITH {_checklist()}
SELECT site, AphiaID, species, "group", records, max_year, category
FROM cl WHERE NOT source_dna AND (source_obis OR source_gbif)"""

SAMPLE_VOLUMES = f"""WITH {_RESOLVED}
SELECT site, materialSampleID, TRY_CAST(trunc(sampleSize) AS INTEGER) AS sampleSize
FROM (SELECT DISTINCT site, materialSampleID, sampleSize FROM pub)"""

SAMPLE_RICHNESS = f"""WITH {_RESOLVED}
SELECT site, materialSampleID, count(DISTINCT species) AS species FROM pub GROUP BY site, materialSampleID"""

SAMPLE_TOTALS = f"""WITH {_RESOLVED}
SELECT site, locality, materialSampleID, locationID, {_sum_na("organismQuantity")} AS reads,
  {_nd_na("DNA_sequence")} AS asvs,
  first(decimalLongitude ORDER BY rn) AS decimalLongitude, first(decimalLatitude ORDER BY rn) AS decimalLatitude
FROM pub GROUP BY site, locality, materialSampleID, locationID"""

SAMPLE_STATS = f"""WITH {_RESOLVED},
tot AS ({SAMPLE_TOTALS.replace("WITH " + _RESOLVED, "")}),
vol AS (SELECT site, materialSampleID, TRY_CAST(trunc(sampleSize) AS INTEGER) AS sampleSize
        FROM (SELECT DISTINCT site, materialSampleID, sampleSize FROM pub)),
ric AS (SELECT site, materialSampleID, count(DISTINCT species) AS species FROM pub GROUP BY site, materialSampleID)
SELECT t.site, t.locality, t.materialSampleID, t.locationID, t.reads, t.asvs, t.decimalLongitude,
  t.decimalLatitude, v.sampleSize, r.species
FROM tot t
LEFT JOIN vol v ON v.site = t.site AND v.materialSampleID IS NOT DISTINCT FROM t.materialSampleID
LEFT JOIN ric r ON r.site = t.site AND r.materialSampleID IS NOT DISTINCT FROM t.materialSampleID"""

SITE_DNA_STATS = f"""WITH {_RESOLVED},
s AS (SELECT site, {_sum_na("organismQuantity")} AS reads, {_nd_na("DNA_sequence")} AS asvs FROM pub GROUP BY site)
SELECT m.site, CASE WHEN s.site IS NULL THEN 0 ELSE s.reads END::BIGINT AS reads,
  CASE WHEN s.site IS NULL THEN 0 ELSE s.asvs END::BIGINT AS asvs
FROM site_manifest m LEFT JOIN s ON s.site = m.site"""

MARKER_STATS = f"""WITH {_RESOLVED}
SELECT site, pcr_primer_name_forward, {_sum_na("organismQuantity")} AS reads,
  count(DISTINCT species) AS species, {_nd_na("DNA_sequence")} AS asvs
FROM pub GROUP BY site, pcr_primer_name_forward"""

FAMILY_MARKER_READS = f"""WITH {_RESOLVED}
SELECT site, family, pcr_primer_name_forward, {_sum_na("organismQuantity")} AS reads
FROM pub GROUP BY site, family, pcr_primer_name_forward"""

THREATENED_DB_COUNTS = f"""WITH {_checklist()}
SELECT site, category, {_nd_na("species")} AS obis_species
FROM cl WHERE category IN {_THREATENED} AND (source_obis OR source_gbif) GROUP BY site, category"""

THREATENED_EDNA_COUNTS = f"""WITH {_checklist()}
SELECT site, category, {_nd_na("species")} AS edna_species
FROM cl WHERE category IN {_THREATENED} AND source_dna GROUP BY site, category"""

REDLIST_STATS = f"""WITH {_checklist()},
dbc AS (SELECT site, category, {_nd_na("species")} AS obis_species
        FROM cl WHERE category IN {_THREATENED} AND (source_obis OR source_gbif) GROUP BY site, category),
edc AS (SELECT site, category, {_nd_na("species")} AS edna_species
        FROM cl WHERE category IN {_THREATENED} AND source_dna GROUP BY site, category)
SELECT d.site, d.category, d.obis_species, e.edna_species,
  CAST(e.edna_species AS DOUBLE) / d.obis_species AS fraction
FROM dbc d LEFT JOIN edc e ON e.site = d.site AND e.category = d.category"""

GROUP_COUNTS = f"""WITH {_checklist()}
SELECT site, "group", count(*) AS n_species FROM cl WHERE "group" IS NOT NULL GROUP BY site, "group\""""

GROUP_COUNTS_EDNA = f"""WITH {_checklist()}
SELECT site, "group", count(*) AS n_species FROM cl WHERE source_dna AND "group" IS NOT NULL GROUP BY site, "group\""""

SOURCE_STATS = f"""WITH {_checklist()},
s AS (SELECT site, count(*) FILTER (WHERE source_obis) AS obis, count(*) FILTER (WHERE source_gbif) AS gbif,
        count(*) FILTER (WHERE source_obis OR source_gbif) AS db, count(*) FILTER (WHERE source_dna) AS edna,
        count(*) FILTER (WHERE source_dna AND (source_obis OR source_gbif)) AS "both"
      FROM cl GROUP BY site)
SELECT m.site, coalesce(s.obis, 0) AS obis, coalesce(s.gbif, 0) AS gbif, coalesce(s.db, 0) AS db,
  coalesce(s.edna, 0) AS edna, coalesce(s."both", 0) AS "both"
FROM site_manifest m LEFT JOIN s ON s.site = m.site"""

MANIFEST_COVERAGE = """WITH sites AS (
  SELECT site FROM site_manifest UNION SELECT site FROM detections UNION SELECT site FROM database_species
)
SELECT s.site, s.site IN (SELECT site FROM site_manifest) AS listed,
  (SELECT count(*) FROM detections d WHERE d.site = s.site) AS detections,
  (SELECT count(*) FROM database_species b WHERE b.site = s.site) AS database_rows
FROM sites s"""

UNRESOLVED_DETECTIONS = f"""WITH d AS (
  SELECT occurrenceID, site, scientificNameID, {_taxon_id("NULLIF(scientificNameID, '')")} AS raw_aphiaid
  FROM detections
), c AS (
  SELECT d.*, CASE WHEN d.raw_aphiaid IS NULL THEN 'unparsed'
    WHEN r.AphiaID IS NULL THEN 'unknown_taxon'
    WHEN t.AphiaID IS NULL THEN 'no_accepted' END AS reason
  FROM d LEFT JOIN register_taxa r ON r.AphiaID = d.raw_aphiaid
  LEFT JOIN register_taxa t ON t.AphiaID = r.valid_AphiaID
)
SELECT occurrenceID, site, scientificNameID, raw_aphiaid, reason FROM c WHERE reason IS NOT NULL"""

TAXONOMY_CHANGE_AUDIT = f"""WITH {_RESOLVED}
SELECT verbatimScientificName, scientificName, raw_aphiaid, resolved_aphiaid, count(*) AS detections,
  count(DISTINCT site) AS sites
FROM res WHERE verbatimScientificName IS DISTINCT FROM scientificName
GROUP BY verbatimScientificName, scientificName, raw_aphiaid, resolved_aphiaid"""

LINEAGE_CONFLICTS = f"""WITH {_checklist()}
SELECT site, AphiaID, count(*) AS variants,
  coalesce(list_sort(list_distinct(list(family) FILTER (WHERE family IS NOT NULL))), []) AS families
FROM merged WHERE AphiaID IS NOT NULL GROUP BY site, AphiaID HAVING count(*) >= 2"""

DUPLICATE_SEQUENCE_RECORDS = f"""WITH {_SEQ}
SELECT occurrenceID, count(*) AS records, count(DISTINCT DNA_sequence) AS sequences
FROM seqs WHERE occurrenceID IS NOT NULL GROUP BY occurrenceID HAVING count(*) >= 2"""

ASSESSMENT_NAME_CONFLICTS = """SELECT scientific_name, count(*) AS assessments,
  list_sort(list_distinct(list(category))) AS categories
FROM threat_assessments WHERE population IS NULL GROUP BY scientific_name HAVING count(*) >= 2"""

SAMPLES_WITHOUT_SEQUENCES = f"""WITH {_DET}, {_SEQ}
SELECT site, materialSampleID, count(*) AS detections, CAST(coalesce(sum(organismQuantity), 0) AS BIGINT) AS reads
FROM det d
WHERE NOT EXISTS (SELECT 1 FROM seqs s WHERE s.occurrenceID IS NOT DISTINCT FROM d.occurrenceID)
GROUP BY site, materialSampleID"""

SEQUENCE_LENGTH_PROFILE = f"""WITH {_SEQ}
SELECT target_gene, pcr_primer_name_forward, count(*) AS records, count(DISTINCT DNA_sequence) AS variants,
  CAST(min(length(DNA_sequence)) AS INTEGER) AS min_length, CAST(max(length(DNA_sequence)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE length(DNA_sequence) > 1000) AS over_1000
FROM seqs WHERE DNA_sequence IS NOT NULL GROUP BY target_gene, pcr_primer_name_forward"""

SITE_SUMMARY = f"""WITH {_checklist()},
o AS (SELECT site, count(DISTINCT materialSampleID) AS samples, {_sum_na("organismQuantity")} AS reads,
        {_nd_na("DNA_sequence")} AS asvs FROM pub GROUP BY site),
c AS (SELECT site, count(*) AS checklist_rows, count(*) FILTER (WHERE source_dna) AS edna_rows,
        count(DISTINCT species) FILTER (WHERE category IN {_THREATENED}) AS threatened FROM cl GROUP BY site)
SELECT m.site, coalesce(o.samples, 0) AS samples,
  CASE WHEN o.site IS NULL THEN 0 ELSE o.reads END::BIGINT AS reads, coalesce(o.asvs, 0) AS asvs,
  coalesce(c.checklist_rows, 0) AS checklist_rows, coalesce(c.edna_rows, 0) AS edna_rows,
  coalesce(c.threatened, 0) AS threatened
FROM site_manifest m LEFT JOIN o ON o.site = m.site LEFT JOIN c ON c.site = m.site"""

SPECIES_SITE_INCIDENCE = f"""WITH {_checklist()}
SELECT AphiaID, count(DISTINCT site) FILTER (WHERE source_dna) AS edna_sites,
  count(DISTINCT site) FILTER (WHERE source_obis OR source_gbif) AS db_sites,
  coalesce(list_sort(list_distinct(list(species) FILTER (WHERE species IS NOT NULL))), []) AS names
FROM cl WHERE AphiaID IS NOT NULL GROUP BY AphiaID"""

ASV_SHARING_ACROSS_SITES = f"""WITH {_RESOLVED}
SELECT DNA_sequence, count(DISTINCT site) AS sites,
  count(DISTINCT (site, materialSampleID)) FILTER (WHERE materialSampleID IS NOT NULL) AS samples,
  {_sum_na("organismQuantity")} AS reads, count(DISTINCT resolved_aphiaid) AS taxa
FROM res WHERE DNA_sequence IS NOT NULL GROUP BY DNA_sequence HAVING count(DISTINCT site) >= 2"""

MARKER_SPECIES_OVERLAP = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="pub")},
t AS (SELECT site, AphiaID, list_sort(list_distinct(list(pcr_primer_name_forward) FILTER (WHERE pcr_primer_name_forward IS NOT NULL))) AS primers
      FROM sp WHERE AphiaID IS NOT NULL GROUP BY site, AphiaID)
SELECT site, primers, count(*) AS species FROM t WHERE primers IS NOT NULL AND len(primers) > 0 GROUP BY site, primers"""

VERNACULAR_COVERAGE = f"""WITH {_checklist()},
s AS (SELECT site, count(*) AS rows_, count(vernacular) AS named, count(*) FILTER (WHERE source_dna) AS edna_rows,
        count(vernacular) FILTER (WHERE source_dna) AS edna_named FROM cl GROUP BY site)
SELECT m.site, coalesce(s.rows_, 0) AS "rows", coalesce(s.named, 0) AS named,
  coalesce(s.edna_rows, 0) AS edna_rows, coalesce(s.edna_named, 0) AS edna_named
FROM site_manifest m LEFT JOIN s ON s.site = m.site"""

SAMPLE_SPECIES_READS = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="pub")}
SELECT site, materialSampleID, AphiaID, {_sum_na("organismQuantity")} AS reads, {_nd_na("DNA_sequence")} AS asvs,
  min(species) AS species
FROM sp GROUP BY site, materialSampleID, AphiaID"""

GROUP_READ_SHARE = f"""WITH {_RESOLVED},
g AS (SELECT site, {_GROUP_CASE} AS "group", organismQuantity FROM pub WHERE organismQuantity IS NOT NULL),
s AS (SELECT site, "group", CAST(sum(organismQuantity) AS BIGINT) AS reads FROM g GROUP BY site, "group")
SELECT site, "group", reads,
  CASE WHEN sum(reads) OVER (PARTITION BY site) = 0 THEN NULL
       ELSE CAST(reads AS DOUBLE) / sum(reads) OVER (PARTITION BY site) END AS share
FROM s"""

THREATENED_EDNA_DETECTIONS = f"""WITH {_checklist()},
sp_pub AS (SELECT * FROM sp WHERE site IN (SELECT site FROM site_manifest)),
t AS (SELECT site, AphiaID, species, category, max(reads) AS reads, max(asvs) AS asvs
      FROM cl WHERE source_dna AND category IN {_THREATENED} GROUP BY site, AphiaID, species, category),
n AS (SELECT site, AphiaID, count(DISTINCT materialSampleID) AS samples FROM sp_pub GROUP BY site, AphiaID)
SELECT t.site, t.AphiaID, t.species, t.category, t.reads, t.asvs, coalesce(n.samples, 0) AS samples
FROM t LEFT JOIN n ON n.site = t.site AND n.AphiaID IS NOT DISTINCT FROM t.AphiaID"""

FIRST_DETECTION_PER_SPECIES = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="pub")},
r AS (SELECT * FROM sp WHERE AphiaID IS NOT NULL AND eventDate IS NOT NULL),
f AS (SELECT site, AphiaID, min(eventDate) AS first_seen, max(eventDate) AS last_seen,
        count(DISTINCT materialSampleID) AS samples FROM r GROUP BY site, AphiaID)
SELECT f.site, f.AphiaID, f.first_seen, f.last_seen, f.samples,
  (SELECT min(r.materialSampleID) FROM r WHERE r.site = f.site AND r.AphiaID = f.AphiaID
     AND r.eventDate = f.first_seen) AS first_sample
FROM f"""

HABITAT_PROFILE_BY_SITE = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="pub")}, {_EDNA_FLAGGED}
SELECT site, isMarine, isBrackish, isFreshwater, isTerrestrial, count(*) AS species, {_sum_na("reads")} AS reads
FROM edna_f GROUP BY site, isMarine, isBrackish, isFreshwater, isTerrestrial"""

SPECIES_ACCUMULATION_BY_SAMPLE = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="pub")},
r AS (SELECT * FROM sp WHERE materialSampleID IS NOT NULL AND eventDate IS NOT NULL AND AphiaID IS NOT NULL),
s AS (SELECT site, materialSampleID, min(eventDate) AS sample_time FROM r GROUP BY site, materialSampleID),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY sample_time, materialSampleID) AS INTEGER) AS sample_rank FROM s),
fst AS (SELECT r.site, r.AphiaID, min(k.sample_rank) AS first_rank FROM r
        JOIN k ON k.site = r.site AND k.materialSampleID = r.materialSampleID GROUP BY r.site, r.AphiaID),
nw AS (SELECT site, first_rank, count(*) AS new_species FROM fst GROUP BY site, first_rank)
SELECT k.site, k.materialSampleID, k.sample_time, k.sample_rank, coalesce(nw.new_species, 0) AS new_species,
  CAST(sum(coalesce(nw.new_species, 0)) OVER (PARTITION BY k.site ORDER BY k.sample_rank) AS BIGINT) AS cumulative_species
FROM k LEFT JOIN nw ON nw.site = k.site AND nw.first_rank = k.sample_rank"""

EDNA_SURVEY_COMPLETENESS = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="pub")},
m AS (SELECT site, count(DISTINCT materialSampleID) AS samples FROM pub GROUP BY site),
i AS (SELECT site, AphiaID, count(DISTINCT materialSampleID) AS n FROM sp
      WHERE AphiaID IS NOT NULL AND materialSampleID IS NOT NULL GROUP BY site, AphiaID),
s AS (SELECT site, count(*) AS observed, count(*) FILTER (n = 1) AS q1, count(*) FILTER (n = 2) AS q2 FROM i GROUP BY site),
j AS (SELECT site_manifest.site, coalesce(samples, 0) AS samples, coalesce(observed, 0) AS observed,
        coalesce(q1, 0) AS uniques, coalesce(q2, 0) AS duplicates
      FROM site_manifest LEFT JOIN m ON m.site = site_manifest.site LEFT JOIN s ON s.site = site_manifest.site),
e AS (SELECT *, CAST(observed + CASE WHEN samples > 0 THEN (samples - 1.0::DOUBLE) / samples * uniques * (uniques - 1)
        / (2 * (duplicates + 1)) ELSE 0 END AS DOUBLE) AS estimated FROM j)
SELECT *, CASE WHEN estimated > 0 THEN observed / estimated END AS completeness FROM e"""

SITE_SPECIES_SIMILARITY = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="pub")},
h AS (SELECT DISTINCT site, AphiaID FROM sp WHERE AphiaID IS NOT NULL),
n AS (SELECT site, count(*) AS n FROM h GROUP BY site),
p AS (SELECT a.site AS site_a, b.site AS site_b, a.n AS species_a, b.n AS species_b,
        (SELECT count(*) FROM h x JOIN h y ON x.AphiaID = y.AphiaID WHERE x.site = a.site AND y.site = b.site) AS shared
      FROM n a JOIN n b ON a.site < b.site)
SELECT *, shared / CAST(species_a + species_b - shared AS DOUBLE) AS jaccard FROM p"""

SPECIES_ACCUMULATION_BY_MARKER = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="pub")},
r AS (SELECT * FROM sp WHERE materialSampleID IS NOT NULL AND eventDate IS NOT NULL AND AphiaID IS NOT NULL),
s AS (SELECT site, materialSampleID, min(eventDate) AS sample_time FROM r GROUP BY site, materialSampleID),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY sample_time, materialSampleID) AS INTEGER) AS sample_rank FROM s),
fst AS (SELECT r.site, r.pcr_primer_name_forward AS marker, r.AphiaID, min(k.sample_rank) AS first_rank FROM r
        JOIN k ON k.site = r.site AND k.materialSampleID = r.materialSampleID
        WHERE r.pcr_primer_name_forward IS NOT NULL GROUP BY ALL),
mk AS (SELECT DISTINCT site, marker FROM fst),
nw AS (SELECT site, marker, first_rank, count(*) AS new_species FROM fst GROUP BY ALL)
SELECT k.site, mk.marker AS pcr_primer_name_forward, k.materialSampleID, k.sample_time, k.sample_rank,
  coalesce(nw.new_species, 0) AS new_species,
  CAST(sum(coalesce(nw.new_species, 0)) OVER (PARTITION BY k.site, mk.marker ORDER BY k.sample_rank) AS BIGINT) AS cumulative_species
FROM k JOIN mk ON mk.site = k.site
LEFT JOIN nw ON nw.site = k.site AND nw.marker = mk.marker AND nw.first_rank = k.sample_rank"""

_PLAIN_NAME = "trim(regexp_replace(lower({x}), '[\\s\\x{{A0}}]+', ' ', 'g'))"

MISSED_THREAT_ASSESSMENTS = f"""WITH {_checklist()}
SELECT DISTINCT c.site, c.AphiaID, c.species, a.scientific_name AS assessed_name, a.category
FROM cl c JOIN threat_assessments a ON {_PLAIN_NAME.format(x="c.species")} = {_PLAIN_NAME.format(x="a.scientific_name")}
WHERE c.category IS NULL AND a.population IS NULL"""

DECONTAMINATED_MARKER_STATS = f"""WITH {_RESOLVED},
m AS (SELECT *, coalesce(kingdom = 'Bacteria', FALSE) OR coalesce(DNA_sequence IN (
        SELECT DNA_sequence FROM lab_variants WHERE is_control AND DNA_sequence <> ''), FALSE) AS gone FROM pub),
k AS (SELECT site, pcr_primer_name_forward AS p, {_sum_na("organismQuantity")} AS reads, count(DISTINCT species) AS species,
        {_nd_na("DNA_sequence")} AS asvs FROM m WHERE NOT gone GROUP BY ALL),
r AS (SELECT site, pcr_primer_name_forward AS p, CAST(coalesce(sum(organismQuantity) FILTER (WHERE gone), 0) AS BIGINT) AS removed_reads
      FROM m GROUP BY ALL)
SELECT r.site, r.p AS pcr_primer_name_forward, CASE WHEN k.site IS NULL THEN 0 ELSE k.reads END AS reads,
  coalesce(k.species, 0) AS species, coalesce(k.asvs, 0) AS asvs, r.removed_reads
FROM r LEFT JOIN k ON k.site = r.site AND k.p IS NOT DISTINCT FROM r.p"""

RECOVER_TAXA_BY_NAME = f"""WITH q AS (
  SELECT DISTINCT d.occurrenceID, d.scientificName, {_PLAIN_NAME.format(x="d.scientificName")} AS nm
  FROM detections d WHERE NOT EXISTS (
    SELECT 1 FROM register_taxa r WHERE r.AphiaID = {_taxon_id("NULLIF(d.scientificNameID, '')")})
), hit AS (
  SELECT DISTINCT {_PLAIN_NAME.format(x="r.scientificname")} AS nm, a.AphiaID AS id, a.scientificname AS name
  FROM register_taxa r LEFT JOIN register_taxa a ON a.AphiaID = r.valid_AphiaID
), n AS (SELECT nm, count(id) AS targets, min(id) AS id, min(name) AS name FROM hit WHERE nm <> '' GROUP BY nm)
SELECT q.occurrenceID, q.scientificName,
  CASE WHEN n.nm IS NULL THEN 'no_match' WHEN targets = 0 THEN 'no_accepted' WHEN targets = 1 THEN 'recovered' ELSE 'ambiguous' END AS status,
  CASE WHEN targets = 1 THEN n.id END AS accepted_aphiaid, CASE WHEN targets = 1 THEN n.name END AS accepted_name
FROM q LEFT JOIN n ON n.nm = q.nm"""

TAXONOMIC_READ_TREE = f"""WITH {_RESOLVED}, r AS (SELECT * FROM pub WHERE organismQuantity IS NOT NULL)
SELECT site, CASE grouping_id(kingdom, phylum, "class", "order", family, genus, species)
    WHEN 127 THEN 'site' WHEN 63 THEN 'kingdom' WHEN 31 THEN 'phylum' WHEN 15 THEN 'class' WHEN 7 THEN 'order'
    WHEN 3 THEN 'family' WHEN 1 THEN 'genus' ELSE 'species' END AS level,
  kingdom, phylum, "class", "order", family, genus, species,
  CAST(sum(organismQuantity) AS BIGINT) AS reads, count(DISTINCT sp) AS species_count
FROM (SELECT *, species AS sp FROM r)
GROUP BY site, ROLLUP (kingdom, phylum, "class", "order", family, genus, species)"""

SAMPLING_CAMPAIGNS = f"""WITH {_RESOLVED}, {_SPECIES_ROWS.format(src="pub")},
t AS (SELECT DISTINCT site, eventDate FROM pub WHERE eventDate IS NOT NULL),
g AS (SELECT *, coalesce(eventDate - lag(eventDate) OVER w > INTERVAL 14 DAY, TRUE) AS fresh FROM t WINDOW w AS (PARTITION BY site ORDER BY eventDate)),
c AS (SELECT site, eventDate, CAST(count(*) FILTER (WHERE fresh) OVER (PARTITION BY site ORDER BY eventDate) AS INTEGER) AS campaign FROM g),
s AS (SELECT c.site, campaign, min(eventDate) AS started, max(eventDate) AS ended, count(DISTINCT materialSampleID) AS samples
      FROM c JOIN pub USING (site, eventDate) GROUP BY ALL),
a AS (SELECT DISTINCT c.site, campaign, AphiaID FROM c JOIN sp USING (site, eventDate) WHERE AphiaID IS NOT NULL),
n AS (SELECT site, campaign, count(*) AS species, count(*) FILTER (WHERE campaign = f) AS new_species
      FROM (SELECT *, min(campaign) OVER (PARTITION BY site, AphiaID) AS f FROM a) GROUP BY ALL)
SELECT s.site, s.campaign, started, ended, samples, coalesce(species, 0) AS species, coalesce(new_species, 0) AS new_species
FROM s LEFT JOIN n USING (site, campaign)"""

SPECIES_TURNOVER_BY_VISIT = f"""WITH {_RESOLVED}, p2 AS (SELECT * FROM pub WHERE locationID IS NOT NULL AND eventDate IS NOT NULL),
v AS (SELECT site, locationID, CAST(eventDate AT TIME ZONE 'UTC' AS DATE) AS day,
        coalesce(list_distinct(list(TRY_CAST(NULLIF(regexp_extract(scientificNameID, '[0-9]+', 0), '') AS BIGINT)) FILTER (WHERE taxonRank = 'species')), []) AS ids
      FROM p2 GROUP BY ALL),
w AS (SELECT *, lag(day) OVER o AS previous_day, lag(ids) OVER o AS before FROM v WINDOW o AS (PARTITION BY site, locationID ORDER BY day))
SELECT site, locationID, day, previous_day, CAST(len(ids) AS BIGINT) AS species,
  CASE WHEN previous_day IS NOT NULL THEN CAST(len(list_filter(ids, lambda x: NOT list_contains(before, x))) AS BIGINT) END AS gained,
  CASE WHEN previous_day IS NOT NULL THEN CAST(len(list_filter(before, lambda x: NOT list_contains(ids, x))) AS BIGINT) END AS lost
FROM w"""

ORACLE_SQL: dict[str, str] = {
    "decontaminated_marker_stats": DECONTAMINATED_MARKER_STATS,
    "recover_taxa_by_name": RECOVER_TAXA_BY_NAME,
    "taxonomic_read_tree": TAXONOMIC_READ_TREE,
    "sampling_campaigns": SAMPLING_CAMPAIGNS,
    "species_turnover_by_visit": SPECIES_TURNOVER_BY_VISIT,
    "edna_survey_completeness": EDNA_SURVEY_COMPLETENESS,
    "site_species_similarity": SITE_SPECIES_SIMILARITY,
    "species_accumulation_by_marker": SPECIES_ACCUMULATION_BY_MARKER,
    "missed_threat_assessments": MISSED_THREAT_ASSESSMENTS,
    "load_detections": LOAD_DETECTIONS,
    "load_sequence_records": LOAD_SEQUENCE_RECORDS,
    "load_register_snapshot": LOAD_REGISTER_SNAPSHOT,
    "load_database_species": LOAD_DATABASE_SPECIES,
    "load_global_assessments": LOAD_GLOBAL_ASSESSMENTS,
    "vernacular_labels": VERNACULAR_LABELS,
    "synonym_map": SYNONYM_MAP,
    "accepted_taxa": ACCEPTED_TAXA,
    "attach_sequences": ATTACH_SEQUENCES,
    "resolve_detection_taxonomy": RESOLVE_DETECTION_TAXONOMY,
    "species_detections": SPECIES_DETECTIONS,
    "build_edna_species": BUILD_EDNA_SPECIES,
    "classify_register_groups": CLASSIFY_REGISTER_GROUPS,
    "register_pointer_check": REGISTER_POINTER_CHECK,
    "merged_sources": MERGED_SOURCES,
    "build_site_checklists": BUILD_SITE_CHECKLISTS,
    "checklist_marine_only": CHECKLIST_MARINE_ONLY,
    "checklist_database_only": CHECKLIST_DATABASE_ONLY,
    "threatened_checklist": THREATENED_CHECKLIST,
    "edna_only_species": EDNA_ONLY_SPECIES,
    "database_only_species": DATABASE_ONLY_SPECIES,
    "sample_volumes": SAMPLE_VOLUMES,
    "sample_richness": SAMPLE_RICHNESS,
    "sample_totals": SAMPLE_TOTALS,
    "sample_stats": SAMPLE_STATS,
    "site_dna_stats": SITE_DNA_STATS,
    "marker_stats": MARKER_STATS,
    "family_marker_reads": FAMILY_MARKER_READS,
    "threatened_db_counts": THREATENED_DB_COUNTS,
    "threatened_edna_counts": THREATENED_EDNA_COUNTS,
    "redlist_stats": REDLIST_STATS,
    "group_counts": GROUP_COUNTS,
    "group_counts_edna": GROUP_COUNTS_EDNA,
    "source_stats": SOURCE_STATS,
    "manifest_coverage": MANIFEST_COVERAGE,
    "unresolved_detections": UNRESOLVED_DETECTIONS,
    "taxonomy_change_audit": TAXONOMY_CHANGE_AUDIT,
    "lineage_conflicts": LINEAGE_CONFLICTS,
    "duplicate_sequence_records": DUPLICATE_SEQUENCE_RECORDS,
    "assessment_name_conflicts": ASSESSMENT_NAME_CONFLICTS,
    "samples_without_sequences": SAMPLES_WITHOUT_SEQUENCES,
    "sequence_length_profile": SEQUENCE_LENGTH_PROFILE,
    "site_summary": SITE_SUMMARY,
    "species_site_incidence": SPECIES_SITE_INCIDENCE,
    "asv_sharing_across_sites": ASV_SHARING_ACROSS_SITES,
    "marker_species_overlap": MARKER_SPECIES_OVERLAP,
    "vernacular_coverage": VERNACULAR_COVERAGE,
    "sample_species_reads": SAMPLE_SPECIES_READS,
    "group_read_share": GROUP_READ_SHARE,
    "threatened_edna_detections": THREATENED_EDNA_DETECTIONS,
    "first_detection_per_species": FIRST_DETECTION_PER_SPECIES,
    "habitat_profile_by_site": HABITAT_PROFILE_BY_SITE,
    "species_accumulation_by_sample": SPECIES_ACCUMULATION_BY_SAMPLE,
}
