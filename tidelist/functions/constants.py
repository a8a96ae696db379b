"""Fixed values that decide results; they must stay exactly as written."""

# Prefix of a marine taxon register LSID; the taxon number follows it.
LSID_PREFIX = "urn:lsid:marinespecies.org:taxname:"

# Threat categories that count as threatened; the two extinct ones count too.
THREATENED_CATEGORIES = ("CR", "EN", "EW", "EX", "VU")

# Languages of common names used in labels, in label order (English first).
LABEL_LANGUAGES = ("ENG", "FRA")

# Display groups: the first matching rule wins, compared exactly and
# case-sensitively. Each rule is (label, lineage column, values).
GROUP_RULES = (
    ("fish", "class", ("Actinopteri", "Cladistii", "Coelacanthi", "Elasmobranchii",
                       "Holocephali", "Myxini", "Petromyzonti", "Teleostei")),
    ("turtles", "order", ("Testudines",)),
    ("mammals", "class", ("Mammalia",)),
    ("birds", "class", ("Aves",)),
    ("amphibians", "class", ("Amphibia",)),
    ("molluscs", "phylum", ("Mollusca",)),
    ("algae", "phylum", ("Chlorophyta", "Haptophyta", "Rhodophyta", "Ochrophyta", "Bacillariophyta")),
    ("sponges", "phylum", ("Porifera",)),
    ("cnidarians", "phylum", ("Cnidaria", "Ctenophora")),
    ("unicellular", "phylum", ("Cercozoa", "Amoebozoa", "Myzozoa")),
    ("fungi", "phylum", ("Ascomycota", "Oomycota")),
    ("worms", "phylum", ("Nemertea", "Gnathostomulida", "Annelida")),
    ("moss animals", "phylum", ("Bryozoa",)),
    ("horseshoe worms", "phylum", ("Phoronida",)),
    ("echinoderms", "phylum", ("Echinodermata",)),
    ("copepods", "class", ("Copepoda",)),
    ("crustaceans", "class", ("Malacostraca", "Thecostraca", "Branchiopoda")),
    ("arrow worms", "phylum", ("Chaetognatha",)),
    ("sea squirts", "class", ("Ascidiacea",)),
)

# Lineage columns, top to bottom.
LINEAGE = ("kingdom", "phylum", "class", "order", "family", "genus")

# Habitat flags of the register, as named on resolved detections.
HABITAT_FLAGS = ("isMarine", "isBrackish", "isFreshwater", "isTerrestrial")
