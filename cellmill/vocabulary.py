"""Default marker dictionary and label map for human blood cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmill.operators.joins import create_small_table
from cellmill.sources.tables import SCHEMAS

# Main type, subtype and marker genes. The order breaks ties between subtypes.
BLOOD_MARKERS = [
    ("T cells", "CD4+ T", ["CD3D", "CD3E", "CD4", "IL7R", "CCR7", "LEF1"]),
    ("T cells", "CD8+ T", ["CD3D", "CD3E", "CD8A", "CD8B", "GZMK", "CCL5"]),
    ("T cells", "Naive CD4+ T", ["CD3D", "CD4", "IL7R", "CCR7", "TCF7", "LEF1"]),
    ("T cells", "Memory CD4+ T", ["CD3D", "CD4", "IL7R", "CD44", "CD69"]),
    ("T cells", "Regulatory T", ["CD3D", "CD4", "FOXP3", "IL2RA", "CTLA4"]),
    ("T cells", "NK T", ["CD3D", "KLRD1", "KLRF1", "NCR1"]),
    ("B cells", "Naive B", ["MS4A1", "CD79A", "CD79B", "IGHD", "TCL1A"]),
    ("B cells", "Memory B", ["MS4A1", "CD79A", "CD27", "IGHG1"]),
    ("B cells", "Plasma", ["IGHG1", "MZB1", "SDC1", "CD27", "XBP1"]),
    ("Myeloid", "CD14+ Monocytes", ["LYZ", "CD14", "S100A8", "S100A9", "FCN1"]),
    ("Myeloid", "CD16+ Monocytes", ["LYZ", "FCGR3A", "MS4A7", "CDKN1C"]),
    ("Myeloid", "Dendritic", ["FCER1A", "CST3", "CLEC10A"]),
    ("NK cells", "NK", ["NKG7", "GNLY", "KLRF1", "KLRD1", "NCAM1", "FCGR3A"]),
    ("Other", "Platelets", ["PPBP", "PF4", "GNG11"]),
]

# Maps each common category to its source labels.
BLOOD_CATEGORIES = {
    "CD4+ T": [
        "Naive CD4 T",
        "Memory CD4 T",
        "CD4 Naive",
        "CD4 TCM",
        "CD4 TEM",
        "Treg",
        "CD4+ T cells",
        "CD4+ T cell",
        "CD4+ T",
        "Naive CD4+ T",
        "Regulatory T",
    ],
    "CD8+ T": ["CD8 T", "CD8 Naive", "CD8 TEM_1", "CD8 TEM_2", "CD8+ T cell", "CD8+ T"],
    "B": [
        "B",
        "Naive B",
        "Memory B",
        "Intermediate B",
        "Plasma",
        "Naive B cells",
        "B cell",
    ],
    "Monocytes": [
        "CD14+ Mono",
        "CD14 Mono",
        "FCGR3A+ Mono",
        "CD16 Mono",
        "CD14+ Monocytes",
        "CD14+ Monocyte",
        "CD16+ Monocytes",
    ],
    "NK": ["NK", "NK cells"],
    "DC": ["DC", "cDC", "pDC", "Dendritic cells", "Dendritic"],
    "Other": ["Platelet", "HSPC", "MAIT", "gdT", "Platelets", "Unknown"],
}


def build_blood_marker_sets(spark: SparkSession) -> DataFrame:
    """Build a `marker_sets` table from `BLOOD_MARKERS`."""
    rows = [
        (subtype_ord, *marker_set)
        for subtype_ord, marker_set in enumerate(BLOOD_MARKERS, start=1)
    ]
    return create_small_table(spark, rows, SCHEMAS["marker_sets"])


def build_blood_label_map(spark: SparkSession) -> DataFrame:
    """Build a `label_map` table from `BLOOD_CATEGORIES`."""
    rows = [
        (label, category)
        for category, labels in BLOOD_CATEGORIES.items()
        for label in labels
    ]
    return create_small_table(spark, rows, SCHEMAS["label_map"])
