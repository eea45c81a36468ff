"""Test the search for purged bytes against a brute-force sliding-window comparison. All content is synthetic."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakecull.operators.shared_bytes import find_anchored_segments, find_shared_bytes
from tests.comparing import assert_same_rows

SCHEMA = "id long, n int, data binary"


def brute_force(chunks, purged_ids, min_length):
    contents, sources, rows = defaultdict(bytes), {}, []
    for *_, data, content_id in sorted(
        {(n is None, n or 0, data, parent_id) for parent_id, n, data in chunks if data}
    ):
        contents[content_id] += data

    def sliding_windows(data):
        return [
            (i, data[i : i + min_length]) for i in range(len(data) - min_length + 1)
        ]

    purged = {
        content_id: contents.pop(content_id)
        for content_id in sorted(purged_ids)
        if content_id in contents
    }
    for content_id, data in reversed(purged.items()):
        sources |= {window: content_id for _, window in sliding_windows(data)}
    for content_id, data in contents.items():
        copies = [
            (range(len(data)), source)
            for source, original in purged.items()
            if original == data
        ]
        matches = copies + [
            (range(i, i + min_length), sources[w])
            for i, w in sliding_windows(data)
            if w in sources
        ]
        if matches:
            covered = set().union(*(offsets for offsets, _ in matches))
            rows.append(
                (
                    content_id,
                    len(data),
                    len(covered),
                    min(source for _, source in matches),
                    bool(copies),
                )
            )
    return rows


def make_random_chunks(rng, content_id, data):
    """Split data into random-sized chunks with sparse sequence numbers, including duplicate, null and empty chunks."""
    boundaries = sorted(
        rng.choices(range(len(data) + 1), k=rng.choice([0, 3, len(data) // 2]))
    )
    chunks = [
        data[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(data)])
    ]
    rows = [(content_id, 300 * i - 1000, chunk) for i, chunk in enumerate(chunks)]
    return [
        *rows[:-1],
        (content_id, None, chunks[-1]),
        *rows[:-1:2],
        (content_id, 5, None),
    ]


@given(
    st.lists(st.text("ab", max_size=30).map(str.encode), min_size=1), st.integers(1, 9)
)
def test_each_window_is_in_one_segment_and_equal_windows_share_anchor(blocks, shortest):
    anchors = {}
    for block, segments in zip(
        blocks,
        find_anchored_segments(pa.array(blocks), shortest).to_pylist(),
        strict=True,
    ):
        windows = [
            (seg["start"] + i, seg["anchor"])
            for seg in segments
            for i in range(seg["size"] - shortest + 1)
        ]
        assert [offset for offset, _ in windows] == list(
            range(len(block) - shortest + 1)
        )
        assert all(
            anchors.setdefault(block[offset : offset + shortest], anchor) == anchor
            for offset, anchor in windows
        )


@pytest.mark.parametrize(
    ("session", "shortest", "block_bytes"),
    [("spark", 48, 100), ("shuffling_spark", 7, 5)],
)
def test_finds_shifted_partial_and_rechunked_copies(
    request, session, shortest, block_bytes
):
    spark = request.getfixturevalue(session)
    rng = random.Random(shortest)
    secret = rng.randbytes(700)
    other = rng.randbytes(300)
    purged = [
        secret[200:500] + other,
        secret,
        bytes(400),
        b"tiny",
        b"",
        b"ab" * 90,
        secret,
    ]
    contents = [
        *purged,
        *purged,
        b"tin",
        b"tiny!",
        bytes(shortest),
        bytes(2000),
        other[:90] + secret[-90:],
    ]
    for size in (shortest - 1, shortest, shortest + 1, 130, 400) * 6:
        start = rng.randrange(len(secret) - size + 1)
        contents.append(
            rng.randbytes(rng.randrange(70))
            + secret[start : start + size]
            + rng.randbytes(9)
        )
    chunks = [
        row
        for content_id, data in enumerate(contents)
        for row in make_random_chunks(rng, content_id, data)
    ]
    # Ties on the sequence number are broken by unsigned byte comparison.
    chunks += [(-1, 0, b"\x01\x80"), (99, 2, b"\x80"), (99, 2, b"\x01")]
    result_df = find_shared_bytes(
        spark.createDataFrame(chunks, SCHEMA), spark.range(-2, 7), shortest, block_bytes
    )
    assert_same_rows(result_df, brute_force(chunks, range(-2, 7), shortest))


def test_leaves_no_purged_bytes_in_scratch_files(spark, tmp_path):
    session = spark.newSession()
    secret = random.Random(0).randbytes(60)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    chunks_df = session.createDataFrame([(0, 0, secret), (1, 0, b"<" + secret)], SCHEMA)
    assert_same_rows(
        find_shared_bytes(chunks_df, session.range(1), 48), [(1, 61, 60, 0, False)]
    )
    scratch_files = list(filter(Path.is_file, tmp_path.rglob("*")))
    assert scratch_files and not any(
        secret[20:40] in path.read_bytes() for path in scratch_files
    )
