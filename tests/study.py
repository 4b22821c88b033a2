"""Generate a small synthetic test study with known structure and many edge-case rows.

The data simulates five cancers, three subtypes of the most common one, co-expressed genes, a tumor
effect, site effects, a survival risk factor, near-duplicate samples and swapped labels. The control
sample accounts for a third of the rows.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from genemelt.model import FEED_SCHEMA, long_schema
from genemelt.plans.cohorts import PANEL_GENES
from genemelt.plans.dataset import CONTROL_SAMPLE_ID, EXAMPLE_SAMPLE_ID

NUM_SAMPLES = 360
CANCERS = {"VORN": 0.4, "QELM": 0.25, "ZATH": 0.15, "JUXA": 0.1, "WIBR": 0.1}
SITES = {"K7": 0.5, "M2": 0.3, "P9": 0.2}

# The last two names sort one way by code point and the other way in UTF-16.
GENES = [*PANEL_GENES, *(f"g{i}" for i in range(60)), "Upper", "7β", "ｚ", "𝐚"]

SWAPPED_MATRIX_SAMPLE_ID = "NEW-0003"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "float": pa.float32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_START = datetime(2025, 3, 3)


@dataclass(frozen=True)
class Study:
    """The study's table directory (``folder``) and ground truth per regular sample (``truth``)."""

    folder: str
    truth: pd.DataFrame


def write_study(folder: Path) -> Study:
    """Write each table as three Parquet files so that grouping by sample requires a shuffle."""
    rng = np.random.default_rng(7)
    truth, levels = _simulate_samples(rng, NUM_SAMPLES + 40)
    tables = {
        "gene_expression": _build_long_table(rng, truth[:NUM_SAMPLES], levels),
        "expression_matrix": _build_matrix_table(truth, levels),
        "expression_feed": _build_feed_table(rng, truth, levels),
        "sample_sheet": _build_sample_sheet(truth),
        "matrix_csv_lines": _build_csv_lines(),
        "gene_catalog": _build_gene_catalog(),
        "gene_sets": _build_gene_sets(rng),
        "unit_points": _table(
            "x double, y double", [(0, 0), (0, 0), (1, 0), (0.7, 0.7), (nan, 0)]
        ),
    }
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = table.take(np.arange(part, table.num_rows, 3))
            pq.write_table(rows, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return Study(str(folder), truth.set_index("sample_id"))


def _table(schema_ddl: str, rows: list[tuple]) -> pa.Table:
    fields = map(str.split, schema_ddl.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _simulate_samples(
    rng: np.random.Generator, count: int
) -> tuple[pd.DataFrame, np.ndarray]:
    def draw_effects(
        num_groups: int, stddev: float, gene_fraction: float
    ) -> np.ndarray:
        shape = (num_groups, len(GENES))
        return rng.normal(0, stddev, shape) * (rng.random(shape) < gene_fraction)

    cancer_idx = rng.choice(len(CANCERS), count, p=list(CANCERS.values()))
    site_idx = rng.choice(len(SITES), count, p=list(SITES.values()))
    subtype = np.where(cancer_idx == 0, rng.integers(1, 4, count), 0)
    is_normal = rng.random(count) < 0.25
    latent_factors = rng.normal(0, 1, (count, 3))
    levels = (
        rng.uniform(5, 10, len(GENES))
        + draw_effects(len(CANCERS), 2.5, 0.4)[cancer_idx]
        + draw_effects(4, 2.5, 0.25)[subtype]
        + draw_effects(2, 1.0, 0.2)[1 * is_normal]
        + draw_effects(len(SITES), 0.3, 1)[site_idx]
        + latent_factors @ draw_effects(3, 0.8, 0.4)
        + rng.normal(0, 1, (count, len(GENES)))
        * np.array([0.5, 0.5, 1.0])[site_idx, None]
    )
    levels[rng.random(count) < 0.4, GENES.index("xaret6")] = 0

    survival_days = 900 * rng.weibull(2, count) * np.exp(-latent_factors[:, 0])
    censoring_days = rng.uniform(100, 2500, count)
    cancers = np.array(list(CANCERS))[cancer_idx]
    ids = [EXAMPLE_SAMPLE_ID, *(f"OLD-{i:04d}" for i in range(1, NUM_SAMPLES))]
    truth = {
        "sample_id": ids + [f"NEW-{i:04d}" for i in range(count - NUM_SAMPLES)],
        "cancer": cancers,
        "tumor": np.where(is_normal, "normal", np.char.lower(cancers) + "oma"),
        "site": np.array(list(SITES))[site_idx],
        "subtype": subtype,
        "follow_up_days": (np.minimum(survival_days, censoring_days) // 30 * 30).astype(
            int
        ),
        "deceased": survival_days < censoring_days,
    }
    return pd.DataFrame(truth), np.maximum(levels, 0).round(3)


def _build_long_rows(labels: tuple, levels: np.ndarray) -> list[tuple]:
    return [
        (*labels, gene, float(level)) for gene, level in zip(GENES, levels) if level
    ]


def _get_label_rows(truth: pd.DataFrame) -> list[tuple]:
    return list(
        truth[["sample_id", "cancer", "tumor"]].itertuples(index=False, name=None)
    )


def _build_long_table(
    rng: np.random.Generator, truth: pd.DataFrame, levels: np.ndarray
) -> pa.Table:
    def simulate_replicate(sample_idx: int, stddev: float) -> np.ndarray:
        return (
            levels[sample_idx]
            + rng.normal(0, stddev, len(GENES)) * (levels[sample_idx] > 0)
        ).round(3)

    labels = _get_label_rows(truth)
    rows = [row for sample in zip(labels, levels) for row in _build_long_rows(*sample)]
    for _ in range(NUM_SAMPLES // 2):
        rows += _build_long_rows(
            (CONTROL_SAMPLE_ID, "VORN", "normal"), simulate_replicate(-1, 0.2)
        )
    for i in range(10, 16):
        rows += _build_long_rows(
            (f"TWIN-{i}", *labels[i][1:]), simulate_replicate(i, 0.05)
        )
    for i in range(14):
        rows += _build_long_rows((f"COPY-{i}", *labels[20][1:]), levels[20])

    other_cancer = next(cancer for cancer in CANCERS if cancer != labels[21][1])
    rows += _build_long_rows(
        ("SWAPPED-5", other_cancer, None), simulate_replicate(21, 0.8)
    )
    rows += _build_long_rows(labels[0], levels[0]) + _build_long_rows(
        labels[2], simulate_replicate(2, 0.3)
    )
    rows += _build_long_rows(
        (labels[3][0], "vorn", " NORMAL "), simulate_replicate(3, 0.3)
    )
    rows += _build_long_rows(("BLANK-7", "", ""), simulate_replicate(4, 0.8))
    rows += _build_long_rows(("UNLABELLED-0", None, None), simulate_replicate(5, 0.8))
    rows += _build_long_rows((None, "VORN ", "vornoma"), levels[6]) * 2
    rows += _build_long_rows(("CUT-SHORT-1", *labels[7][1:]), levels[7][:9])
    rows += _build_long_rows(
        (EXAMPLE_SAMPLE_ID.lower(), "QELM", " Normal"), simulate_replicate(8, 0.8)
    )
    rows += [(*labels[0], "g1", value) for value in (nan, nan, inf, -inf)]
    rows += [
        (*labels[9], "g2", 40.0),
        (*labels[9], "stray", -1.5),
        (*labels[1], "stray", 1e-50),
    ]
    rows += [("ALL-ZERO-2", "JUXA", "juxaoma", "silent", zero) for zero in (0.0, -0.0)]
    rows += [("ONLY-NAN-3", "ZATH", None, "never_finite", nan)]
    rows += [
        (*labels[17], gene, 3.0) for gene in ("ZOVAK1", "old-g3", "shared", "two.ways")
    ]
    return _table(long_schema(), rows)


def _build_matrix_table(truth: pd.DataFrame, levels: np.ndarray) -> pa.Table:
    sample_indices = [0, 0, 1, 2, *range(NUM_SAMPLES, len(truth)), *[-1] * 24]
    labels = [_get_label_rows(truth)[i] for i in sample_indices]
    swapped_idx = [sample_id for sample_id, _, _ in labels].index(
        SWAPPED_MATRIX_SAMPLE_ID
    )
    other_cancer = next(
        cancer for cancer in CANCERS if cancer != labels[swapped_idx][1]
    )
    labels[swapped_idx] = (SWAPPED_MATRIX_SAMPLE_ID, other_cancer, "normal")
    labels[-24:] = [(CONTROL_SAMPLE_ID, None, "normal")] * 18 + [
        (None, None, "normal"),
        (None, None, "normal"),
        ("  ", None, None),
        ("NO-TUMOR", None, " "),
        ("ONLY-NAN-3", None, "normal"),
        ("EMPTY", "VORN", "normal"),
    ]
    values = levels[sample_indices]
    values[3] += 0.25
    values[-1] = 0

    def cycle_values(data_type: str, *cells) -> pa.Array:
        return pa.array(
            [*(cells * len(sample_indices))[: len(sample_indices) - 1], None],
            _ARROW_TYPES[data_type],
        )

    # The string column deliberately includes malformed numbers.
    raw_strings = (
        "4.5",
        " 4.5 ",
        "x",
        "NA",
        "",
        "7,5",
        "NaN",
        "-Infinity",
        "1e3",
        "1d",
        "-0",
        None,
    )
    columns = {gene: values[:, i] for i, gene in enumerate(GENES)} | {
        "A-B": cycle_values(
            "double", 1.5, None, 0.0, -0.0, nan, inf, -inf, 1e-50, 1e40, -2.25
        ),
        "a.b": cycle_values("float", 0.1, 0.0, None, nan),
        "a b": cycle_values("int", 3, 0, None),
        "it's `odd`": cycle_values("bigint", 2**53 + 1, -1),
        "té/xt": cycle_values("string", *raw_strings),
        "cells": cycle_values("double", None),
        "cancer_code": cycle_values("bigint", 1, 2),
    }
    for name, label_values in zip(("submitter_id", "cancer", "tumor"), zip(*labels)):
        columns[name] = pa.array(label_values, pa.string())
    return pa.table(columns)


def _build_feed_table(
    rng: np.random.Generator, truth: pd.DataFrame, levels: np.ndarray
) -> pa.Table:
    labels, rows = _get_label_rows(truth), []
    for chunk_id in range(90):
        sample_idx = (
            -1
            if chunk_id % 3 == 0
            else rng.choice([0, 1, 2, 30, NUM_SAMPLES, NUM_SAMPLES + 1])
        )
        sample_labels = (
            (CONTROL_SAMPLE_ID, "VORN", None) if sample_idx < 0 else labels[sample_idx]
        )
        measured_at = _START + timedelta(
            days=int(rng.integers(14)), minutes=30 * (chunk_id % 4)
        )
        received_at = measured_at + timedelta(
            minutes=int(rng.choice([-5, 1, 60, 61, 5000]))
        )
        for cell_no in range(1, 4 if chunk_id % 11 == 0 else 9):
            gene_idx = int(rng.integers(12))
            value = levels[sample_idx, gene_idx] + rng.normal(0, 0.2)
            if rng.random() < 0.2:
                value = rng.choice([None, 0.0, -0.0, nan, inf, 35.0])
            cell = [*sample_labels, GENES[gene_idx], value, measured_at]
            if rng.random() < 0.15:
                cell[rng.choice([0, 1, 3, 5])] = None
            rows.append((chunk_id, 8, cell_no, *cell, received_at))
    redelivered_rows = [
        (*row[:-1], row[-1] + timedelta(days=3)) for row in rows if row[0] % 7 == 0
    ]
    return _table(
        FEED_SCHEMA,
        [(feed_id, *row) for feed_id, row in enumerate(rows + redelivered_rows)],
    )


def _build_sample_sheet(truth: pd.DataFrame) -> pa.Table:
    day = timedelta(days=1)
    listed_samples = truth.drop(columns="subtype").drop(index=[40, 41, NUM_SAMPLES + 5])
    records = [
        (*sample, False, _START)
        for sample in listed_samples.itertuples(index=False, name=None)
    ]
    records += [
        ("OLD-0050", "QELM", None, "K7", 100, True, None, _START),
        ("OLD-0051", "ZATH", "late entry", "K7", 100, True, True, _START - day),
        ("OLD-0052", None, None, None, -1, True, True, _START + day),
        ("OLD-0053", None, "renamed", "k7", None, None, True, _START + day),
        ("OLD-0053", None, None, "K7", 0, None, False, _START + day),
        ("UNLABELLED-0", "JUXA", "juxaoma", "K7", 0, True, False, _START),
        ("NEW-0007", None, None, "K7", 5, False, True, _START + day),
        ("NEVER-MEASURED", "VORN", "normal", "K7", 5, False, True, _START),
        (None, "QELM", "normal", "K7", 5, False, True, _START),
    ]
    records += [
        (CONTROL_SAMPLE_ID, "VORN", "pool", "K7", None, False, False, _START)
    ] * 200
    schema_ddl = (
        "record_id bigint, sample_id string, cancer string, tumor string, site string, "
        "follow_up_days int, deceased boolean, withdrawn boolean, updated_at timestamp_ntz"
    )
    return _table(
        schema_ddl, [(record_id, *record) for record_id, record in enumerate(records)]
    )


def _build_csv_lines() -> pa.Table:
    # Many of these lines are deliberately malformed.
    header = 'g1,submitter_id,"q,1",cancer,Q.1,cancer#,q 1,tumor,"say ""hi""",G1'
    files = {
        "mixed.csv": [
            header,
            "1.5,S1,2,VORN,0,7, 3.5 ,normal,-1e-2,4",
            "1.5,S1,2,VORN,0,7, 3.5 ,normal,-1e-2,4",
            'NA," S,2 ","2.5",,NaN,7,Infinity,"a ""b""",x,',
            ',,,"",,,,,,1e999',
            "",
            " ",
            header,
            "1,S3,2",
            "1,S3,2,VORN,3,7,4,normal,5,6,7",
            '1,S"4,2,VORN,3,7,4,normal,5,6',
            '1,"S5"x,2,VORN,3,7,4,normal,5,6',
            '1,S6,2,VORN,3,7,4,normal,5,"6',
        ],
        "large.csv": ["tumor,cancer,submitter_id,7β,,unknown"]
        + [f"normal,QELM,L{i},{i},{i % 3},0.5" for i in range(40)],
        "labels-only.csv": ["submitter_id,cancer,tumor", "S7,VORN,normal"],
        "no-id.csv": ["Submitter_ID,cancer,tumor,g1", "S8,VORN,normal,1", ""],
        "two-cancers.csv": ["submitter_id,cancer,cancer,tumor", "S9,VORN,VORN,normal"],
        "header-only.csv": ["submitter_id,cancer,tumor,g2"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows.append(("headless.csv", 2, "S10,VORN,normal"))
    return _table("file_name string, line_no bigint, line_text string", rows)


def _build_gene_catalog() -> pa.Table:
    aliases = {
        "g3": ["OLD.g3", "old g3", None],
        "g4": ["shared", "g5"],
        "g6": ["Shared"],
        "g7": [],
    }
    genes = [
        (
            gene,
            aliases.get(gene),
            f"chr{i % 3}" if i % 17 else None,
            i // 6 if i % 13 else None,
        )
        for i, gene in enumerate([*GENES[:-3], "two_ways", "TWO_WAYS", "unmeasured"])
    ]
    return _table(
        "gene string, aliases array<string>, chromosome string, start_pos bigint", genes
    )


def _build_gene_sets(rng: np.random.Generator) -> pa.Table:
    members = [(f"set {i}", gene) for i in range(5) for gene in rng.choice(GENES, 20)]
    panel = ("zovak1", "zovak1", "A_B", "a_b_2", "té_xt", "G1", "unmeasured", None)
    members += [("core_panel", gene) for gene in panel] + [
        ("dead", "silent"),
        ("void", None),
    ]
    return _table("set_name string, gene string", members)


def write_matrix_file(landing_dir: Path, sample_id: str, **genes: object) -> None:
    """Write a single-sample matrix as a Parquet file in the landing directory."""
    landing_dir.mkdir(exist_ok=True)
    row = {"submitter_id": [sample_id], "cancer": "VORN", "tumor": "normal", **genes}
    pd.DataFrame(row).to_parquet(landing_dir / f"{sample_id}.parquet")
