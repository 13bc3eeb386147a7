"""End-to-end CLI tests, from input folders to reports. All input files are synthetic."""

import numpy as np
import pandas as pd
import pytest

from cellmill.cli import main
from tests import made_up
from tests.made_up import write_text_files

MARKERS = {0: "CD3E", 1: "CD8A", 25: "MS4A1", 26: "IGHD", 50: "NKG7", 51: "GNLY"}
GENES = [MARKERS.get(i, gene) for i, gene in enumerate(made_up.GENES)]
N_CELLS = 45


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("files")
    rng = np.random.default_rng(2)
    counts = np.array(
        [made_up.generate_cell_counts(rng, cell % 3) for cell in range(N_CELLS)]
    ).T
    entries = [
        f"{gene + 1} {cell + 1} {counts[gene, cell]}.0"
        for gene, cell in zip(*counts.nonzero())
    ]
    matrix_files = {
        "fresh/outs/matrix.mtx.gz": "\n".join(
            [f"{len(GENES)} {N_CELLS} {len(entries)}", *entries]
        ),
        "fresh/outs/genes.tsv": "\n".join(f"id\t{gene}" for gene in GENES),
        "fresh/outs/barcodes.tsv": "\n".join(f"C{cell}" for cell in range(N_CELLS)),
        "misnamed/GSM1_matrix.mtx": "1 1 0",
        "normalized/matrix.mtx": "1 1 1\n1 1 0.37",
        "normalized/genes.tsv": "id\tA",
        "normalized/barcodes.tsv": "C0",
    }
    cell_types = {f"C{cell}": "TBN"[cell % 3] for cell in range(N_CELLS)}
    metadata = pd.DataFrame({"origin.name": "x", "kind": cell_types})
    export_files = {
        "curated/expression.csv": pd.DataFrame(counts)
        .add_prefix("C")
        .assign(gene_id=GENES)
        .to_csv(index=False),
        "curated/metadata.csv": metadata.to_csv(),
        "unlabeled/expression.csv": "C0,gene_id\n1,A",
    }
    source_args = [
        "--matrix-folders",
        write_text_files(folder / "matrices", matrix_files),
    ]
    source_args += [
        "--export-folders",
        write_text_files(folder / "exports", export_files),
    ]
    assert (
        main(
            [
                "ingest",
                "--tables",
                str(folder / "tables"),
                "--label-column",
                "kind",
                *source_args,
            ]
        )
        == 0
    )
    return str(folder / "tables")


def test_ingest_skips_invalid_folders_and_reports_reason(tables):
    status = pd.read_csv(f"{tables}/ingest.csv").set_index("dataset").status.to_dict()
    assert status.pop("unlabeled").endswith("has no metadata.csv.")
    assert status == {
        "curated": "ok",
        "fresh": "ok",
        "misnamed": "missing_file",
        "normalized": "not_counts",
    }


@pytest.mark.parametrize("command", ["prepare", "learn"])
def test_command_fails_on_empty_input(empty_data, tmp_path, command):
    assert (
        main([command, "--tables", empty_data, "--output", str(tmp_path), "--quiet"])
        == 1
    )
