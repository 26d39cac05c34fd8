"""Store rules, upsert, snapshots, streaming merge and parameterised scans."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from revlens.sources import snapshots


def test_snapshot_versions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    assert snapshots.read_current(spark, root) is None
    snapshots.commit(spark.range(3), root)
    snapshots.commit(spark.range(5), root)
    os.makedirs(snapshots.version_path(root, 3))  # an interrupted write: no _SUCCESS
    assert snapshots.committed_versions(spark, root) == [1, 2]
    assert snapshots.read_current(spark, root).count() == 5
    snapshots.commit(spark.range(7), root)  # goes to version 4; the interrupted folder stays
    assert snapshots.committed_versions(spark, root) == [1, 2, 4]
    assert os.path.isdir(snapshots.version_path(root, 3))
    assert snapshots.read_current(spark, root).count() == 7


def _split_by_batch(src: str, dest: str) -> list[str]:
    table = pq.read_table(src)
    os.makedirs(dest)
    files = []
    for i, b in enumerate(sorted(set(table.column("batch_id").to_pylist()))):
        part = table.filter(pc.equal(table.column("batch_id"), b))
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        pq.write_table(part, path)
        files.append(path)
    return files
