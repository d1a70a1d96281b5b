"""Near-duplicate vectors against the cosines of all pairs."""

import numpy as np
import pytest

from parcelscope.llm.near_vectors import connecting_pairs, near_vectors
from parcelscope.llm.rotation_codes import RotationCodes

SCHEMA = "vec_id long, embedding array<float>, label int, dims string"


def plain_links(rows, least):
    """Links and smallest id of each row's group, over all pairs of a label."""
    def unit(v):
        good = v is not None and None not in v and np.isfinite(v).all() and np.any(v)
        return np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if good else None

    units, links = [unit(r[1]) for r in rows], [set() for _ in rows]
    for i, a in enumerate(units):
        for j, b in enumerate(units[:i]):
            same = a is not None and b is not None and rows[i][2] is not None and rows[i][2] == rows[j][2] and len(a) == len(b)
            if same and a @ b >= least:
                links[i].add(j)
                links[j].add(i)
    lowest = [r[0] for r in rows]
    for _ in rows:
        lowest = [min([lowest[i], *(lowest[j] for j in links[i])]) for i in range(len(rows))]
    return sorted((r[0], len(own), low) for r, own, low in zip(rows, links, lowest))


@pytest.mark.parametrize("cell_rows", [8192, 20])
def test_links_against_all_pairs(spark, cell_rows):
    rng = np.random.default_rng(1)
    centres, rows = rng.normal(size=(12, 24)), []
    for i in range(300):
        spread = rng.choice([0.0, 0.05, 0.1, 0.15])
        rows.append((i, (centres[i % 12] + spread * rng.normal(size=24)).tolist(), i % 2 if i % 7 else 0, "kept"))
    rows += [(301, [2 * x for x in rows[0][1]], 0, ""), (302, None, 0, ""), (302, [0.0] * 24, 0, ""), (303, [None] * 24, 0, ""),
             (304, rows[0][1], None, ""), (305, [float("nan")] * 24, 0, ""), (306, rows[0][1][:9], 0, ""), rows[0], rows[0]]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), bucket_rows=50, cell_rows=cell_rows).collect()
    assert sorted(tuple(r) for r in got) == plain_links(rows, 0.98)


def test_an_empty_table_of_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_are_unbiased_and_keep_near_pairs():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(4000, 64))
    b = a + rng.normal(size=a.shape) * 0.2
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    codes, cosine = RotationCodes(64), (a * b).sum(1)
    packed, factors = codes.encode(a)
    signs = np.unpackbits(packed.view(np.uint8), axis=1) * 2.0 - 1
    estimate = (signs * codes.rotated(b)).sum(1) / np.sqrt(codes.bits) / factors
    assert abs(np.mean(estimate - cosine)) < 0.002
    kept = codes.may_reach(packed[:500], factors[:500], codes.rotated(b[:500]), 0.98)
    assert kept.diagonal()[cosine[:500] >= 0.98].all() and kept.mean() < 0.01


def test_few_pairs_connect_all_near_codes():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**63, (30, 2), np.uint64)[rng.integers(0, 30, 600)]
    codes[:, 0] ^= np.uint64(1) << rng.integers(0, 60, 600).astype(np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None]).sum(2) <= 2

    def groups(pairs):
        group = np.arange(600)
        for a, b in pairs:
            group[group == max(group[a], group[b])] = min(group[a], group[b])
        return group.tolist()

    assert groups(zip(*connecting_pairs(codes, 2, block=16))) == groups(np.argwhere(near))
