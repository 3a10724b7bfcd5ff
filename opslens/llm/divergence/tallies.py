"""Map-side aggregation of term counts, before any shuffle."""

import re
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opslens.llm.arrays import (
    Batches,
    flatten_bytes,
    to_list_array,
    run_start_mask,
    iter_text_blocks,
)
from opslens.llm.words import Words, build_translation_table

TALLY = """
    lang string, term binary, documents bigint, lang_count bigint,
    sources array<struct<source: string, count: bigint>>
"""

BLOCK_BYTES = 2**20
BYTES_PER_TALLY = 2**24

# A term is a run of ASCII letters and non-ASCII characters. All other bytes are delimiters.
_GAPS = bytes(code for code in range(128) if chr(code) not in ascii_letters)
_FOLDING = build_translation_table(_GAPS)
_GAP = re.compile(b"[%s]" % re.escape(_GAPS))


def tally_terms(batches: Batches) -> Batches:
    """Aggregate ``lang, source, text`` batches into partial term counts.

    Emits one row per language and term for every few megabytes of input.
    """
    buffer, buffered_bytes = [], 0
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        if len(flatten_bytes(block["text"])[0]) > BLOCK_BYTES:
            yield _count_long_text_terms(block)
            continue
        words = Words.of(block["text"], _FOLDING)
        terms = to_list_array(words.take(np.arange(len(words))), words.offsets)
        buffer.append(block.drop_columns("text").append_column("terms", terms))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= BYTES_PER_TALLY:
            yield _count_terms(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _count_terms(pa.Table.from_batches(buffer))


def _count_long_text_terms(doc: pa.RecordBatch) -> pa.RecordBatch:
    """Count the terms of one text slice by slice, so only its distinct terms stay in memory.

    Partial counts are merged whenever unmerged rows outnumber merged ones, keeping the work linear.
    """
    parts, n_unmerged = [], 0
    for text in _iter_text_slices(doc["text"]):
        words = Words.of(text, _FOLDING)
        slice_counts = pc.value_counts(words.take(np.arange(len(words))))
        parts.append(pa.table(slice_counts.flatten(), names=["term", "count"]))
        if (n_unmerged := n_unmerged + len(slice_counts)) > len(parts[0]):
            parts, n_unmerged = [_merge_term_counts(parts)], 0
    terms, counts = (
        column.combine_chunks() for column in _merge_term_counts(parts).columns
    )
    lang, source = (pa.repeat(doc[name][0], len(terms)) for name in ("lang", "source"))
    sources = pa.StructArray.from_arrays([source, counts], ["source", "count"])
    return pa.record_batch(
        {
            "lang": lang,
            "term": terms,
            "documents": np.ones(len(terms), np.int64),
            "lang_count": counts,
            "sources": to_list_array(sources, np.arange(len(terms) + 1)),
        }
    )


def _iter_text_slices(text: pa.Array) -> Iterator[pa.Array]:
    """Split one text at term boundaries into slices of about ``BLOCK_BYTES``."""
    content, start = flatten_bytes(text)[0].data, 0
    while delimiter := _GAP.search(content, start + BLOCK_BYTES):
        yield pa.array([bytes(content[start : delimiter.start()])])
        start = delimiter.end()
    yield pa.array([bytes(content[start:])])


def _merge_term_counts(parts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(parts)
        .group_by("term", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"term": sums["term"], "count": sums["count_sum"]})


def _count_terms(table: pa.Table) -> pa.RecordBatch:
    """Count terms by sorting occurrences once, into runs by term, language, source and document."""
    (docs,) = table.sort_by(
        [("lang", "ascending"), ("source", "ascending")]
    ).to_batches()
    terms = docs["terms"].flatten().dictionary_encode()
    keys = terms.indices.to_numpy().astype(np.int64) << 32
    keys |= docs["terms"].value_parent_indices().to_numpy()
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    term_idx = keys[run_starts] >> 32
    doc_idx = keys[run_starts] & 0xFFFFFFFF

    def change_mask(column: str) -> np.ndarray:
        return run_start_mask(
            docs[column].dictionary_encode().indices.to_numpy()[doc_idx]
        )

    is_new_row = run_start_mask(term_idx) | change_mask("lang")
    rows = np.flatnonzero(is_new_row)
    entries = np.flatnonzero(is_new_row | change_mask("source"))
    sources = pa.StructArray.from_arrays(
        [
            docs["source"].take(doc_idx[entries]),
            np.diff(run_starts[entries], append=len(keys)),
        ],
        ["source", "count"],
    )
    return pa.record_batch(
        {
            "lang": docs["lang"].take(doc_idx[rows]),
            "term": terms.dictionary.take(term_idx[rows]),
            "documents": np.diff(rows, append=len(run_starts)),
            "lang_count": np.diff(run_starts[rows], append=len(keys)),
            "sources": to_list_array(
                sources, np.append(np.searchsorted(entries, rows), len(entries))
            ),
        }
    )
