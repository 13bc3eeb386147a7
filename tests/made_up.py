"""Small input tables covering edge cases. All names, counts and malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
from collections import defaultdict
from datetime import datetime
from itertools import count
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellmill.sources.tables import SCHEMAS

CELL_TYPES = ["Alpha", "Beta, naive", "γ/δ"]
CELL_TYPE_SYNONYMS = ["A cell", "B cell", "G cell"]
SPECIAL_CHARS_DATASET = "odd/näme=50% +x"
N_GENES = 360
GENES = [f"G{i}" for i in range(N_GENES - 9)] + [
    "X",
    "X",
    "X-1",
    "X",
    "NA",
    "mt-1",
    "β 2",
    "MT-1",
    "MT-2",
]
EDGE_CASE_NOTES = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "back\\slash",
    "ünïcode " * 900,
    "#1",
    "dos\r\nline",
]

TableRows = dict[str, list[tuple]]


def day(month: int, day_of_month: int = 1) -> datetime:
    return datetime(2025, month, day_of_month)


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, tables: TableRows) -> str:
    """Write all input tables. Tables missing from `tables` are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_text_files(folder: Path, files: dict[str, str]) -> str:
    """Write text files keyed by relative path, compressing those that end in `.gz`."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


def generate_cell_counts(rng: np.random.Generator, cell_type_idx: int) -> np.ndarray:
    """Sample gene counts for one cell. Each cell type has 25 marker genes, the first five most highly expressed."""
    rates = np.linspace(0.8, 3.0, N_GENES)
    rates[:75] = 0.05
    rates[25 * cell_type_idx : 25 * cell_type_idx + 25] = [12] * 5 + [1.5] * 20
    rates[100:110] = 500
    return rng.poisson(rates)


def _add_sparse_datasets(tables: TableRows, rng: np.random.Generator) -> None:
    cell_ids, annotation_ids = count(-20, 7), count(1)

    def add_features(
        dataset: str, feature_type: str | None, gene_order: np.ndarray
    ) -> dict[int, int]:
        feature_indices = {
            gene: 3 * rank + 10**10 * (rank > 300)
            for rank, gene in enumerate(gene_order.tolist(), start=1)
        }
        tables["features"] += [
            (dataset, idx, f"id{gene}", GENES[gene], feature_type)
            for gene, idx in feature_indices.items()
        ]
        if feature_type:
            tables["features"] += [
                (dataset, 1, "p", "G3", "Antibody Capture"),
                (dataset, 2, "q", "G400", None),
            ]
        return feature_indices

    def add_cell(
        dataset: str,
        library_id: int,
        feature_indices: dict[int, int],
        counts: np.ndarray,
        label: str | None,
    ) -> int:
        cell_id = next(cell_ids)
        tables["barcodes"].append(
            (cell_id, dataset, library_id, 1000 - cell_id, f"BC{cell_id}")
        )
        tables["cell_annotations"].append(
            (next(annotation_ids), dataset, f"BC{cell_id}", label, day(4), None)
        )
        for gene, feature_idx in feature_indices.items():
            late_count = int(counts[gene] > 1 and rng.random() < 0.05)
            initial_count = int(counts[gene]) - late_count
            tables["matrix_entries"].append(
                (
                    library_id,
                    1000 - cell_id,
                    feature_idx,
                    initial_count,
                    day(3 + library_id % 2),
                )
            )
            tables["matrix_entries"] += [
                (library_id, 1000 - cell_id, feature_idx, 1, day(5, 31))
            ] * late_count
        return cell_id

    core_features = add_features("blood_core", None, np.arange(N_GENES))
    shuffled_features = add_features(
        SPECIAL_CHARS_DATASET, "Gene Expression", rng.permutation(N_GENES)[:-12]
    )
    reversed_features = add_features("007", "Gene Expression", np.arange(N_GENES)[::-1])
    for i in range(72):
        add_cell(
            "blood_core",
            1 + i % 2,
            core_features,
            generate_cell_counts(rng, i % 3),
            CELL_TYPES[i % 3],
        )
    for i in range(36):
        add_cell(
            SPECIAL_CHARS_DATASET,
            3,
            shuffled_features,
            generate_cell_counts(rng, i % 3),
            CELL_TYPE_SYNONYMS[i % 3],
        )
        add_cell(
            "007",
            3,
            reversed_features,
            generate_cell_counts(rng, i % 3),
            "Unseen" if i == 5 else CELL_TYPES[i % 3],
        )
    for label in (None, "filtered", "Filtered", "", "Unknown", "Unknown"):
        add_cell("blood_core", 2, core_features, generate_cell_counts(rng, 0), label)
    add_cell(
        "single",
        4,
        add_features("single", None, np.arange(N_GENES)),
        generate_cell_counts(rng, 1),
        "Alpha",
    )
    add_cell(
        "shallow",
        5,
        add_features("shallow", None, np.arange(50)),
        generate_cell_counts(rng, 1),
        "Alpha",
    )
    add_cell("featureless", 6, core_features, generate_cell_counts(rng, 1), "Alpha")
    one_labeled_features = add_features("one_labeled", None, np.arange(N_GENES))
    for label in ("Alpha", None, None, None):
        add_cell(
            "one_labeled", 7, one_labeled_features, generate_cell_counts(rng, 2), label
        )

    # QC boundary cases: an empty cell; 199 and 200 genes; a mitochondrial fraction of exactly 20%, and just below.
    for n_non_mito_genes, mito_count in (
        (0, 0),
        (199, 0),
        (200, 0),
        (200, 50),
        (200, 49),
    ):
        counts = np.zeros(N_GENES, int)
        counts[:n_non_mito_genes], counts[-1] = 1, mito_count
        last_cell_id = add_cell("blood_core", 1, core_features, counts, "Alpha")

    cell_key = (1, 1000 - last_cell_id)
    tables["barcodes"] += [
        (10**12, "blood_core", *cell_key, f"BC{last_cell_id}"),
        (10**12 + 1, "blood_core", 8, 1, " "),
    ]
    tables["matrix_entries"] += [(*cell_key, core_features[0], 1, day(4, 30))] * 3000
    tables["matrix_entries"] += [
        (*cell_key, core_features[300], value, day(3)) for value in (None, 0, -4)
    ]
    tables["matrix_entries"] += [(8, 1, core_features[7], 2**30, day(3))] * 4
    tables["matrix_entries"] += [(8, 1, 4, 1, day(3)), (9, 1, 3, 1, day(3))]
    tables["matrix_entries"] += [
        (3, row[3], 1, 9, day(3)) for row in tables["barcodes"] if row[2] == 3
    ]
    revisions = [
        ("BC-20", "Beta, naive", day(3)),
        ("BC-13", None, day(5)),
        ("BC-6", "Alpha", day(4)),
        ("nobody", "Alpha", day(4)),
    ]
    tables["cell_annotations"] += 2 * [
        (next(annotation_ids), "blood_core", *row, None) for row in revisions
    ]


def _add_dense_datasets(tables: TableRows, rng: np.random.Generator) -> None:
    annotation_ids = count(10_000)
    for dataset, cell_types in (
        ("curated_core", CELL_TYPES),
        ("curated_full", CELL_TYPE_SYNONYMS),
    ):
        for plate in range(3):
            barcodes = [f"P{plate}C{i}" for i in range(15)] + ["shared"]
            counts = (
                np.array([generate_cell_counts(rng, i % 3) for i in range(16)])
                .T.astype(str)
                .astype(object)
            )
            counts[5, :3], counts[6, 0] = ["NA", "", "3.0"], "2.5"
            lines = [
                "",
                ",".join(['"gene_id"', *barcodes, "empty", "biotype", "signed"]),
            ]
            for gene, row in zip(GENES, counts):
                lines.append(
                    ",".join(
                        [
                            f'"{gene}"',
                            *row,
                            "0",
                            "coding",
                            "-1" if gene == "G9" else "1",
                        ]
                    )
                )
            lines += [None, "G999,oops,1"]
            path = f"../{dataset}/{plate}.csv"
            tables["expression_lines"] += [
                (dataset, path, 2 * n + 1, line) for n, line in enumerate(lines)
            ]
            for i, barcode in enumerate([*barcodes, "empty", "signed"]):
                if i != 14:
                    label = "filtered" if i == 13 else cell_types[i % 3]
                    note = EDGE_CASE_NOTES[i % len(EDGE_CASE_NOTES)]
                    tables["cell_annotations"].append(
                        (next(annotation_ids), dataset, barcode, label, day(3), note)
                    )
    tables["expression_lines"] += tables["expression_lines"][:40]
    tables["expression_lines"] += [
        ("curated_broken", "b.csv", *line)
        for line in [(1, "c1,c2,gene"), (2, "1,2,G1")]
    ]


def _add_matrix_files(tables: TableRows) -> None:
    features = [
        "i1\tX\tGene Expression",
        "i2\tX\tGene Expression",
        "i3\tchr1:5\tPeaks",
        "i4\t X-1\tGene Expression\textra",
    ]
    entries = [
        "1 1 2",
        "% note",
        " 1  1 3 ",
        "2 3 1",
        "3 1 9",
        "4 2 0",
        "4 3 007",
        None,
    ]
    valid_files = {
        "a/matrix.mtx.gz": ["%%MatrixMarket", " ", "4 3 6", *entries],
        "a/features.tsv": ["", *features],
        "barcodes.tsv": ["AA", "", "CC\tmore", "AA"],
    }
    overrides_by_delivery = {
        "sound": {"a/notes.txt": ["1 2"], "A/matrix.mtx": ["ignored"]},
        "old_format": {"z/genes.tsv": ["i1\tX", "i2\tX", "i3\tX-1", "i4\t"]},
        "no_entries": {"b/matrix.mtx": ["4 3 0"]},
        "blank_file": {"barcodes.tsv": [" ", None]},
        "only_comments": {"b/matrix.mtx": ["% nothing"]},
        "garbled": {"b/matrix.mtx": ["4 3 1", "1 1 1.5"]},
        "too_long": {"b/matrix.mtx": ["4 3 1", "1 1 1234567890"]},
        "tabbed": {"b/matrix.mtx": ["4 3 1", "1\t1\t1"]},
        "no_tab": {"z/genes.tsv": ["i1 X", *features[1:]]},
        "cut": {"b/matrix.mtx": ["4 3 2", "1 1 1"]},
        "beyond": {"b/matrix.mtx": ["4 3 1", "1 4 1"]},
        "position_zero": {"b/matrix.mtx": ["4 3 1", "0 1 1"]},
    }
    for delivery, overrides in overrides_by_delivery.items():
        for path, lines in (valid_files | overrides).items():
            for i, line in enumerate(lines):
                tables["matrix_file_lines"].append(
                    (delivery, f"{delivery}/{path}", 100_000 * i + 1, line)
                )
    tables["matrix_file_lines"] += tables["matrix_file_lines"][::3]
    tables["matrix_file_lines"] += [
        ("stray", "stray/xmatrix.mtx", 1, "1"),
        ("void", "void/barcodes.tsv", 1, None),
    ]


def _add_atlas(tables: TableRows, rng: np.random.Generator) -> None:
    centroids = 2 * rng.normal(size=(3, 50))
    cell_ids = iter(rng.permutation(1000).tolist())

    def add_cell(study: str, label: str | None, vector: list | None) -> None:
        tables["atlas_cells"].append((next(cell_ids), study, label, vector))

    for study, n_cells in (("anchor", 90), ("cohort", 60), ("12", 3), ("alone", 1)):
        for i in range(n_cells):
            add_cell(
                study,
                CELL_TYPES[i % 3],
                (centroids[i % 3] + rng.normal(size=50)).tolist(),
            )
    for label in 5 * [*CELL_TYPES, None, "Unknown", "filtered"]:
        add_cell("anchor", label, centroids[0].tolist())
    for _ in range(5):
        add_cell("cohort", CELL_TYPES[1], centroids[1].tolist())
    for study in ("anchor", "cohort"):
        for vector in (
            None,
            [],
            [1.0] * 49,
            [nan, inf, -inf, None, *centroids[1, 4:].tolist()],
            centroids[0].tolist(),
        ):
            add_cell(study, "Alpha", vector)
    add_cell("cohort", "Stranger", [1e6, *centroids[2, 1:].tolist()])


def _add_model_scores(tables: TableRows, rng: np.random.Generator) -> None:
    classes = [*CELL_TYPES, "Rare"]
    for run in ("first", "second/run"):
        for model, accuracy in {
            "good": 0.9,
            "fair": 0.6,
            "twin": 0.6,
            "poor": 0.2,
            "mute": 0.7,
            "perfect": 1.0,
        }.items():
            model_rng = np.random.default_rng(int(100 * accuracy))
            for cell_id in range(90):
                stage = ("train", "cv", "test")[min(cell_id // 20, 2)]
                true_label = classes[cell_id % (3 if stage == "test" else 4)]
                predicted_label = (
                    true_label
                    if model_rng.random() < accuracy
                    else [*classes, "Never", None][model_rng.integers(6)]
                )
                scores = [
                    (
                        name,
                        round(
                            0.6 * model_rng.random() + 0.4 * (name == predicted_label),
                            1,
                        ),
                    )
                    for name in classes
                ]
                edge_case_scores = {
                    50: [*scores, (true_label, nan), (true_label, inf), None],
                    51: [*scores, (true_label, 2.0), (None, 3.0), ("Alpha", None)],
                    60: None,
                    61: [],
                    62: [(true_label, -0.5)],
                }
                logged_scores = (
                    edge_case_scores.get(cell_id, scores[cell_id % 2 :])
                    if stage == "test" and model != "mute"
                    else None
                )
                fold = cell_id % 5 if stage == "cv" and cell_id != 25 else None
                true_label = {70: None, 71: "Never"}.get(cell_id, true_label)
                row = (
                    cell_id,
                    run,
                    model,
                    stage,
                    fold,
                    true_label,
                    predicted_label,
                    logged_scores,
                    day(3, 1 + cell_id % 2),
                )
                tables["model_scores"] += [row] * (1 + (rng.random() < 0.2))
    tables["model_scores"].append(
        (1, "untrained", "good", "test", None, "Alpha", None, None, day(5))
    )


def generate_edge_case_tables() -> TableRows:
    """Generate rows for all input tables, keyed by table name."""
    tables: TableRows = defaultdict(list)
    rng = np.random.default_rng(7)
    _add_sparse_datasets(tables, rng)
    _add_dense_datasets(tables, rng)
    _add_matrix_files(tables)
    _add_atlas(tables, rng)
    _add_model_scores(tables, rng)
    tables["datasets"] = [
        *(
            (name, "not_annotated", None)
            for name in (
                "blood_core",
                SPECIAL_CHARS_DATASET,
                "007",
                "single",
                "shallow",
                "absent",
            )
        ),
        *(
            (name, "annotated", None)
            for name in (
                "curated_core",
                "curated_full",
                "curated_broken",
                "featureless",
            )
        ),
        ("one_labeled", "by_hand", "an approach that nothing implements"),
    ]
    tables["marker_sets"] = [
        (5, "A", "Alpha twin", ["G0", "G1", "G2", "G3", "G4"]),
        (2, "A", "Alpha", ["G4", "G3", "G2", "G1", "G0"]),
        (3, "B", "Beta", ["G25", "G26", "G26", "G27", None, "nowhere"]),
        (4, "G", "Gamma", ["G50", "G51", "G52", "G53"]),
        (9, "None", "Empty", []),
    ]
    tables["label_map"] = [
        *zip(CELL_TYPES, "ABG"),
        *zip(CELL_TYPE_SYNONYMS[:2], "AB"),
        ("A", "chained"),
        ("", "blank"),
    ]
    return tables
