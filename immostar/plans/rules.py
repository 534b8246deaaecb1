"""Constants of the listings job: column layout, synonym maps, thresholds and labels.

These values decide the published results, so they are kept together, in
natural order, and passed to the generic operators as parameters.
"""

from __future__ import annotations

# Columns of a raw listing record, in file order.
LISTING_COLUMNS: tuple[str, ...] = (
    "annonce_id",
    "date_publication",
    "titre",
    "ville",
    "quartier",
    "type_bien",
    "transaction",
    "prix",
    "surface",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "annee_construction",
)

# Text columns that hold numbers.
NUMERIC_COLUMNS: tuple[str, ...] = (
    "prix",
    "surface",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "annee_construction",
)

# Count columns rounded to integers once imputation is done.
COUNT_COLUMNS: tuple[str, ...] = ("nb_chambres", "nb_salles_bain", "etage", "annee_construction")

# Columns imputed with the median of the listings of the same property type.
TYPE_MEDIAN_COLUMNS: tuple[str, ...] = ("nb_chambres", "nb_salles_bain", "etage")

# Columns whose interquartile fences decide which listings are outliers.
FENCE_COLUMNS: tuple[str, ...] = ("prix", "surface", "nb_chambres")
IQR_FACTOR = 1.5

# Title keywords that reveal a missing property type, by priority, with the type they give.
TYPE_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("appartement", "Appartement"),
    ("villa", "Villa"),
    ("terrain", "Terrain"),
    ("bureau", "Bureau"),
    ("duplex", "Duplex"),
)
TITLE_WORDS = 3

# A missing transaction is a sale from this price up (inclusive), a rental below it.
SALE_THRESHOLD = 50_000
SALE = "Vente"
RENTAL = "Location"

# City spellings (lower-case, stripped) and the standard name each maps to.
CITY_SYNONYMS: dict[str, str] = {
    "casablanca": "Casablanca",
    "casa": "Casablanca",
    "rabat": "Rabat",
    "marrakech": "Marrakech",
    "marrakesh": "Marrakech",
    "fes": "Fès",
    "fez": "Fès",
    "tanger": "Tanger",
    "tangier": "Tanger",
    "agadir": "Agadir",
    "meknes": "Meknès",
    "oujda": "Oujda",
    "kenitra": "Kénitra",
    "tetouan": "Tétouan",
    "sale": "Salé",
    "temara": "Témara",
    "mohammedia": "Mohammedia",
    "el jadida": "El Jadida",
    "beni mellal": "Beni Mellal",
    "nador": "Nador",
}

# Property-type spellings and abbreviations and the type each maps to.
TYPE_SYNONYMS: dict[str, str] = {
    "appartement": "Appartement",
    "app": "Appartement",
    "appart": "Appartement",
    "villa": "Villa",
    "terrain": "Terrain",
    "bureau": "Bureau",
    "duplex": "Duplex",
}

# Transaction spellings and the label each maps to ('sale' here is a sale, not the city).
TRANSACTION_SYNONYMS: dict[str, str] = {
    "vente": "Vente",
    "sale": "Vente",
    "location": "Location",
    "louer": "Location",
    "rent": "Location",
}

# Building age is measured against this fixed year.
REFERENCE_YEAR = 2026

# Price tiers: upper bounds (exclusive) and labels; anything above the last bound is the top tier.
SALE_TIERS: tuple[tuple[float, str], ...] = (
    (500_000, "Économique"),
    (1_500_000, "Moyen"),
    (4_000_000, "Haut standing"),
)
RENTAL_TIERS: tuple[tuple[float, str], ...] = (
    (3_000, "Économique"),
    (8_000, "Moyen"),
    (20_000, "Haut standing"),
)
TOP_TIER = "Luxe"

# Area bands, closed on the right: (0, 80] Petit, (80, 150] Moyen, (150, 99999] Grand.
AREA_EDGES: tuple[float, ...] = (0, 80, 150, 99_999)
AREA_LABELS: tuple[str, ...] = ("Petit", "Moyen", "Grand")

# Columns the star load requires, in the order refusal reasons are listed.
STAR_REQUIRED: tuple[str, ...] = (
    "annonce_id",
    "date_publication",
    "ville",
    "type_bien",
    "transaction",
    "categorie_prix",
    "prix",
)

# Attributes of each dimension, in id-numbering order.
DATE_ATTRS: tuple[str, ...] = ("date_publication", "annee", "mois", "trimestre")
LOCATION_ATTRS: tuple[str, ...] = ("ville", "quartier")
PROPERTY_ATTRS: tuple[str, ...] = (
    "type_bien",
    "surface",
    "cat_surface",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "annee_construction",
    "age_estime",
)

# The five dimension keys of the fact, in table order.
FACT_KEYS: tuple[str, ...] = ("date_id", "localisation_id", "bien_id", "transaction_id", "prix_id")

# Labels of the eight warehouse checks.
CHECK_LABELS: dict[str, str] = {
    "date_id": "FAIT — FK date_id nulles",
    "localisation_id": "FAIT — FK localisation_id nulles",
    "bien_id": "FAIT — FK bien_id nulles",
    "transaction_id": "FAIT — FK transaction_id nulles",
    "prix_id": "FAIT — FK prix_id nulles",
    "prix": "FAIT — prix NULL ou négatif",
    "dim_date": "DIM_DATE — doublons",
    "dim_localisation": "DIM_LOC — ville NULL",
}
