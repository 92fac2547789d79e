import random
import re
from string import ascii_lowercase

import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tillhouse.llm.passages import (
    GEAR_TABLE,
    ChunkingConfig,
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
    find_repeated_passages,
)


def split_chunks(text: str) -> list[bytes]:
    data = text.encode()
    bounds = find_chunk_boundaries(data).tolist()
    return [data[start:end] for start, end in zip(bounds, bounds[1:])]


def test_rolling_hash_matches_gear_recurrence():
    data = random.Random(1).randbytes(300)
    state = 0
    expected = []
    for byte in data:
        state = ((state << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(state)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize(
    "text",
    ["", "a", "é" * 3000, "ab " * 999, generate_text(1, 900, "cc").replace(" ", "")],
    ids=len,
)
def test_chunks_are_size_bounded_valid_utf8_and_reconstruct_text(text):
    chunks = split_chunks(text)
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert all(
        0 < len(chunk) <= ChunkingConfig().max_bytes + ChunkingConfig().radius
        for chunk in chunks
    )


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 2000)
    before = split_chunks(text)
    after = split_chunks(f"{text[:5000]}inserted{text[5000:]}")
    assert len(before) > 200 and len(set(before) - set(after)) <= 3


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(6, 16), ChunkingConfig(60, 256)],
    ids=str,
)
def test_repeated_passages_match_brute_force_sliding_window(spark, chunking):
    rng = random.Random(3)
    texts = [
        " ".join(
            generate_text(rng.randrange(40), rng.choice((10, 60))) for _ in range(5)
        )
        for _ in range(30)
    ]
    # Synthetic degenerate input: runs of one repeated word, where the rolling hash has no local minimum.
    word_runs = [
        f"{word} " * count
        for word in ("as", "a", "thonornd")
        for count in (20, 26, 49, 70)
    ]
    texts += [
        f"{generate_text(100 + n, n)} {''.join(rng.sample(word_runs, 3))}{generate_text(200 + n, 9)}"
        for n in range(1, 30)
    ]
    spans_by_window = {}
    for doc_id, text in enumerate(texts):
        words = text.split()
        offsets = [*(match.start() for match in re.finditer(r"\S+", text)), len(text)]
        for i in range(len(words) - 49):
            spans_by_window.setdefault(tuple(words[i : i + 50]), []).append(
                (doc_id, offsets[i], offsets[i + 50])
            )

    def merge_spans(spans) -> list[tuple]:
        merged = []
        for doc_id, start, end in sorted(spans):
            overlaps = merged and merged[-1][0] == doc_id and merged[-1][2] >= start
            merged.append((doc_id, merged.pop()[1] if overlaps else start, end))
        return merged

    results = find_repeated_passages(
        documents(spark, enumerate(texts)).repartition(4), chunking=chunking
    ).collect()
    for column, n_skipped in (("repeated", 0), ("copied", 1)):
        expected = merge_spans(
            span
            for spans in spans_by_window.values()
            if len(spans) > 1
            for span in spans[n_skipped:]
        )
        assert (
            expected
            and sorted((row.doc_key, *span) for row in results for span in row[column])
            == expected
        )


@pytest.mark.parametrize("words", [49, 50, 51])
def test_short_word_passages_use_word_count_threshold_and_exact_boundaries(
    spark, words
):
    rng, rows, expected = random.Random(4), [], {}
    for n in range(100):
        passage = "".join(
            "".join(rng.choices(ascii_lowercase, k=1 + n % 4)) + " "
            for _ in range(words)
        )
        repeated_bytes = len(passage) if words >= 50 else 0
        for doc_id, removed_bytes in ((n, 0), (100 + n, repeated_bytes)):
            prefix = f"{generate_text(doc_id, n)} in{doc_id} "
            suffix = f"out{doc_id} {generate_text(500 + doc_id, 30)}"
            rows.append((doc_id, prefix + passage + suffix))
            expected[doc_id] = (
                repeated_bytes,
                removed_bytes,
                prefix + passage[removed_bytes:] + suffix,
            )
    cleaned = remove_repeated_passages(documents(spark, rows).repartition(4)).collect()
    assert {
        row.doc_id: (row.repeated_bytes, row.removed_bytes, row.text) for row in cleaned
    } == expected


def test_detects_duplicates_with_different_whitespace_and_in_unspaced_scripts(spark):
    spaced = generate_text(5, 51, "cc")
    unspaced = "".join(map(chr, random.Random(5).sample(range(0x4E00, 0x9FFF), 60)))
    rows = [
        (1, spaced),
        (2, "\t" + spaced.replace(" ", " \n") + "\n"),
        (3, f"あ{unspaced}い"),
        (4, f"う{unspaced}え"),
    ]
    cleaned = sorted(remove_repeated_passages(documents(spark, rows)).collect())
    assert [row.text for row in cleaned] == [spaced, "", f"あ{unspaced}い", "うえ"]


def test_keeps_passage_only_in_first_document_regardless_of_offset(spark):
    footer = generate_text(0, 8)
    rows = [
        (
            n,
            f"{generate_text(n, 20 + n)} {generate_text(1000 + n // 2, 51)} {generate_text(500 + n, 30)}\n{footer}",
        )
        for n in range(2, 102)
    ]
    rows += [(n, f"{generate_text(n, 200)}\n{footer}") for n in range(200, 220)]
    cleaned = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    for doc_id, text in rows:
        row, is_duplicate = cleaned[doc_id], doc_id < 200 and doc_id % 2 == 1
        assert (row.repeated_bytes > 0, row.removed_bytes > 0) == (
            doc_id < 200,
            is_duplicate,
        )
        assert len(row.text) == len(text) - row.removed_bytes and set(
            row.text.split()
        ) <= set(text.split())
        assert row.text[:100] == text[:100] and row.text[-150:] == text[-150:]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (None, generate_text(7, 80)),
        (20, f"{generate_text(20, 99)} {generate_text(20, 99)}"),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows, clashing=True)).collect()
    assert_columns_preserved(cleaned)
    changed = {row.doc_id: row.text for row in cleaned if row.removed_bytes}
    assert changed.pop(20).count(generate_text(20, 99)) == 1 and changed == {
        2: "",
        None: "",
    }
    unchanged = [(row.doc_id, row.text) for row in cleaned if not row.removed_bytes]
    assert sorted(unchanged, key=repr) == sorted(
        (row[:2] for row in make_edge_case_rows() if row[0] != 2), key=repr
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
