"""Documents in flat token files against a scan token by token."""

import numpy as np
import pyarrow as pa
import pytest

from storelens.llm import token_counts
from storelens.llm.token_counts import count_file_tokens


def slow_documents(ids, separator):
    found, start = [], 0
    for at, token in enumerate(ids):
        if token == separator:
            found.append((len(found), start, at - start, True))
            start = at + 1
    return found + ([(len(found), start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("id_bytes", [2, 4])
@pytest.mark.parametrize("opens", [True, False])
def test_blocks_are_stitched(spark, tmp_path, monkeypatch, id_bytes, opens):
    if not opens:
        monkeypatch.setattr(token_counts, "_opens", lambda batches: (pa.record_batch({"opened": [False] * len(b)}) for b in batches))
    random, wanted = np.random.default_rng(0), {}
    for number, (count, share) in enumerate([(0, 0), (1, 1), (1, 0), (1000, 0.3), (1000, 0.002), (777, 0), (65, 1), (64, 0.1)]):
        ids = np.where(random.random(count) < share, 7, 7 << 8).astype(f"<u{id_bytes}")
        (tmp_path / f"{number}.bin").write_bytes(ids.tobytes() + b"\x07" * (number % id_bytes))
        wanted[number] = slow_documents(ids.tolist(), 7)
    found = {number: [] for number in wanted}
    for file, *document in count_file_tokens(spark, str(tmp_path), 7, id_bytes, block_bytes=131).collect():
        found[int(file.rsplit("/", 1)[1][:-4])].append(tuple(document))
    assert {number: sorted(rows) for number, rows in found.items()} == wanted


def test_a_file_over_two_gigabytes(spark, tmp_path):
    # Mostly a hole, which takes no disk and reads as zeros.
    ends, tokens = [5, 700_000_000, 1_100_000_000], 1_100_000_007
    with open(tmp_path / "large file%20.bin", "wb") as f:
        for end in ends:
            f.seek(end * 2)
            f.write(b"\x07\x00")
        f.truncate(tokens * 2)
    found = count_file_tokens(spark, str(tmp_path), 7).orderBy("document").collect()
    assert [tuple(r)[1:] for r in found] == [
        (0, 0, 5, True), (1, 6, 699_999_994, True), (2, 700_000_001, 399_999_999, True), (3, 1_100_000_001, 6, False)
    ]
