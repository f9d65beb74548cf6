"""Drug-catalogue preset: the file layouts, vocabulary and lists the jobs use.

Everything domain-specific lives here; the operators take these values as
arguments and work on any catalogue of the same shape.
"""

from __future__ import annotations

from dataclasses import replace

from officina.sources.delimited import Field

# Tab-separated monthly price list, in file order (header names as written).
PRICE_LIST_LAYOUT = [
    Field("CIS", "cis", "int"),
    Field("CIP7", "cip7", "int"),
    Field("Libellé", "libelle"),
    Field("Statut_admin", "statut_admin"),
    Field("AMM", "amm"),
    Field("Date", "date", "date", "dd/MM/yyyy"),
    Field("CIP13", "cip13", "long"),
    Field("Collectivités", "collectivites"),
    Field("Taux_de_remboursement", "taux_de_remboursement"),
    Field("Prix_de_base", "prix_de_base"),
    Field("Prix_final", "prix_final"),
    Field("Taxe", "taxe"),
    Field("Info", "info"),
]
PRICE_LIST_SEPARATOR = "\t"
PRICE_LIST_ENCODING = "windows-1252"

# The complete monthly lists have the same fields, with wider keys and typed
# amounts, in another character set.
_FULL_LIST_KINDS = {"cis": "long", "cip7": "long", "prix_de_base": "float", "prix_final": "float", "taxe": "float"}
FULL_LIST_LAYOUT = [replace(f, kind=_FULL_LIST_KINDS.get(f.column, f.kind)) for f in PRICE_LIST_LAYOUT]
FULL_LIST_ENCODING = "iso-8859-15"

# Keys every clean price-list row must carry, in rule order.
PRICE_KEY_RULES = [("CIS", "cis"), ("CIP7", "cip7"), ("CIP13", "cip13")]
# Amount rules, in order: (rule name, column).
PRICE_AMOUNT_RULES = [("base", "prix_de_base"), ("tax", "taxe"), ("final", "prix_final")]

# Exact status values of an active, marketed package.
ACTIVE_STATUS = {
    "statut_admin": "Présentation active",
    "amm": "Déclaration de commercialisation",
}

# Case-sensitive substrings marking an injected, infused or vaccine route.
ROUTE_KEYWORDS = ["inject", "perf", "seringue", "stylo", "vaccin"]
ROUTE_COLUMNS = ["ref", "forme"]
ACTIVE_SUBSTANCE = "SA"

# RDF vocabulary of the package dump.
VOCAB = "http://vocab.example.org/"
PRED_LABEL = f"<{VOCAB}rdfs#label>"
PRED_HOLDER = f"<{VOCAB}ucd#titulaire>"
PRED_EPHMRA = f"<{VOCAB}ucd#ephMRA>"
PRED_NOTATION = f"<{VOCAB}skos#notation>"
PRED_COMPOSED_BY = f"<{VOCAB}ucd#composedBy>"
PRED_CONTAINS = f"<{VOCAB}ucd#contientSubstance>"
PRED_PRICE = f"<{VOCAB}ucd#prix>"
PRED_PRICE_HISTORY = f"<{VOCAB}ucd#historiquePrix>"
PRED_EFFECTIVE_DATE = f"<{VOCAB}ucd#dateEffet>"
PRED_AMOUNT = f"<{VOCAB}ucd#montant>"
PRED_RATE = f"<{VOCAB}ucd#taux>"
PRED_END_DATE = f"<{VOCAB}ucd#dateFin>"
PRED_RANK = f"<{VOCAB}ucd#rang>"
PRED_PACKAGING = f"<{VOCAB}ucd#conditionnement>"
PRED_QUANTITY = f"<{VOCAB}ucd#quantite>"

# Output column -> predicate of the wide package table.
ENTITY_PREDICATES = {
    "nom": PRED_LABEL,
    "labo": PRED_HOLDER,
    "ephMRA": PRED_EPHMRA,
    "ucd13": PRED_NOTATION,
}
# Columns whose value is an id taken from the literal.
ENTITY_ID_COLUMNS = ["ucd13"]

# Class-prediction experiments: report question -> (classes, substances).
EXPERIMENTS = {
    6: ([117, 372], [94037, 2202]),
    7: ([117, 372], [94037, 2202, 2092]),
    8: ([117, 372, 394], [94037, 2202, 2092, 1014]),
    9: ([117, 372, 394, 204], [94037, 2202, 2092, 1014, 24245]),
    11: ([117, 372, 394, 56, 422], [94037, 2202, 2092, 1014, 24563, 23957, 30981]),
}
SPLIT_SEED = 42
TRAIN_PERCENT = 70
