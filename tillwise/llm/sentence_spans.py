"""Deduplicate passages using sliding spans of sentences (based on Raffel et al., 2020).

Every span is hashed, the hashes are joined across the corpus, and a sentence is removed if it lies
in a span that occurred earlier. A long passage can start or end mid-sentence, so word windows are
joined in the same way. Identical windows share an *anchor* (minimizer), the shorter word n-gram in
them with the smallest hash, so only windows with a repeated anchor need to be compared.

Only hashes and positions are shuffled per span; texts are shuffled to join them to their candidate
windows and to the ranges to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, struct

from tillwise.functions.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from tillwise.llm.batches import ColumnBatch, make_arrow_udf, map_chunks, take_columns
from tillwise.llm.frames import (
    TEXT_KEY,
    shuffle_hash_join,
    join_salted,
    with_text_keys,
    salt_column,
    collect_salts,
    store,
)

# A sentence ends at a line break, at CJK terminal punctuation, or at other terminal punctuation
# followed by optional closing quotes or brackets and then whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…\n。！？](?:(?<=[\n。！？])\s*|["')\]»”’]*\s+)"""
)

_WORD_PATTERN = re.compile(r"\s*\S+\s*")

_DIGEST_BYTES = 8
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOCATION_SCHEMA = "hash long, doc long, variant int, start int, length int"
_SPAN_SCHEMA = f"{_LOCATION_SCHEMA}, again boolean"


@dataclass(frozen=True)
class SpanRule:
    """Minimum lengths for a repeated span to count as a duplicate rather than a coincidence.

    A span needs ``sentences`` sentences totaling ``min_words`` words, which preserves runs of short
    phrases such as "Yes. No. Thanks.", or any number of sentences totaling ``sure_words`` words.
    A passage of ``passage_words`` words qualifies regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 6
    sure_words: int = 40
    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.sure_words:
            raise ValueError(
                "A span needs a sentence, and 1 <= min_words <= sure_words"
            )
        if self.passage_words < 1:
            raise ValueError("A passage needs a word")

    def spans(self, word_counts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted bounds of the shortest valid spans starting and ending at each sentence.

        Together these cover any longer span, so a repeated passage is removed in full.
        """
        word_offsets = lengths_to_offsets(word_counts.values)
        starts = np.arange(len(word_counts.values))
        ends = starts + 1

        def end_after(num_words: int) -> np.ndarray:
            return np.searchsorted(word_offsets, word_offsets[:-1] + num_words)

        def start_before(num_words: int) -> np.ndarray:
            return (
                np.searchsorted(
                    word_offsets, word_offsets[1:] - num_words, side="right"
                )
                - 1
            )

        span_ends = np.maximum(starts + self.sentences, end_after(self.min_words))
        span_ends = np.minimum(span_ends, end_after(self.sure_words))
        span_starts = np.minimum(ends - self.sentences, start_before(self.min_words))
        span_starts = np.maximum(span_starts, start_before(self.sure_words))
        rows = word_counts.row_at(starts)
        forward = (starts * len(word_offsets) + span_ends)[
            span_ends <= word_counts.offsets[rows + 1]
        ]
        backward = (span_starts * len(word_offsets) + ends)[
            span_starts >= word_counts.offsets[rows]
        ]
        return np.divmod(np.union1d(forward, backward), len(word_offsets))


def split_sentences(text: str | None) -> list[str]:
    """Split text into sentences, keeping trailing whitespace. Null or blank text returns ``[]``."""
    if not text or text.isspace():
        return []
    content_start = len(text) - len(text.lstrip())
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, content_start)),
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(boundaries) if start < end]


def remove_duplicate_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return each ``row`` struct with its deduplicated ``text``, ``n_sentences`` and ``n_removed``.

    Spans match if their sentences have the same words, compared by 64-bit hash. The first
    occurrence is kept: the earliest in the document with the smallest id, with null ids last. Rows
    that share an id are not deduplicated against each other.

    If a repeated passage covers only part of a sentence, that part is removed unless it has fewer
    than ``rule.min_words`` words and so could match by chance. ``n_removed`` counts fully and
    partially removed sentences. Texts with nothing to remove, including null and empty ones, are
    returned unchanged. Empty input yields no rows.
    """
    keyed = with_text_keys(documents)
    texts = keyed.select(*TEXT_KEY, "row.text")
    candidates = shuffle_hash_join(
        texts, _find_candidate_windows(texts, rule), TEXT_KEY, "inner"
    )
    duplicate_passages = _repeated_positions(
        map_chunks(candidates, partial(_hash_windows, rule), _SPAN_SCHEMA), "passages"
    )
    duplicate_spans = _repeated_positions(
        map_chunks(texts, partial(_hash_spans, rule), _SPAN_SCHEMA), "cuts"
    )
    marked = shuffle_hash_join(
        shuffle_hash_join(keyed, duplicate_spans, TEXT_KEY, "left"),
        duplicate_passages,
        TEXT_KEY,
        "left",
    )
    result_schema = "struct<text: string, n_sentences: long, n_removed: long>"
    remove_spans_udf = make_arrow_udf(
        partial(_remove_marked_spans, rule), result_schema
    )
    cleaned = marked.select(
        "row", remove_spans_udf(struct("row.text", "cuts", "passages")).alias("cleaned")
    )
    return cleaned.select("row", "cleaned.*")


def _find_candidate_windows(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return, per text, the runs of ``windows`` whose anchor also occurs elsewhere."""
    anchors = store(map_chunks(texts, partial(_hash_anchors, rule), _LOCATION_SCHEMA))
    anchors = anchors.select("*", salt_column("doc", "start"))
    shared_hashes = anchors.groupBy("hash").agg(
        count("*").alias("places"), collect_salts()
    )
    shared_hashes = store(shared_hashes.where(col("places") > 1).drop("places"))
    return _collect_positions_by_text(
        join_salted(anchors, shared_hashes, ["hash"]), "windows"
    )


def _repeated_positions(hashed_spans: DataFrame, output_col: str) -> DataFrame:
    """Collect into ``output_col``, per text, the positions whose hash occurred earlier."""
    spans = store(hashed_spans)
    first_in_text = spans.where(~col("again")).select("*", salt_column("doc"))
    shared_hashes = first_in_text.groupBy("hash").agg(
        F.min("doc").alias("first_doc"), count("*").alias("texts"), collect_salts()
    )
    shared_hashes = store(shared_hashes.where(col("texts") > 1).drop("texts"))
    duplicates = join_salted(first_in_text, shared_hashes, ["hash"]).where(
        col("doc") > col("first_doc")
    )
    position_cols = [*TEXT_KEY, "start", "length"]
    return _collect_positions_by_text(
        duplicates.select(position_cols).union(
            spans.where("again").select(position_cols)
        ),
        output_col,
    )


def _collect_positions_by_text(positions: DataFrame, output_col: str) -> DataFrame:
    ranges = collect_set(array("start", "length")).alias(output_col)
    return store(positions.groupBy(*TEXT_KEY).agg(ranges))


def _hash_spans(rule: SpanRule, piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
    """Yield each span's hash and position; ``again`` flags repeats within the same text."""
    texts = [split_sentences(text) for text in piece["text"].to_pylist()]
    sentence_words = [sentence.split() for sentences in texts for sentence in sentences]
    word_counts = RaggedArray(
        np.fromiter(map(len, sentence_words), np.int64),
        lengths_to_offsets(list(map(len, texts))),
    )
    sentence_digests = b"".join(
        [xxhash.xxh3_64_digest(" ".join(words).encode()) for words in sentence_words]
    )
    starts, ends = rule.spans(word_counts)
    bounds = zip((starts * _DIGEST_BYTES).tolist(), (ends * _DIGEST_BYTES).tolist())
    span_digests = b"".join(
        [xxhash.xxh3_64_digest(sentence_digests[start:end]) for start, end in bounds]
    )
    hashes = np.frombuffer(span_digests, "<i8")
    rows = word_counts.row_at(starts)
    yield {
        "hash": hashes,
        **take_columns(piece, TEXT_KEY, rows),
        "start": starts - word_counts.offsets[rows],
        "length": ends - starts,
        "again": _is_repeat_in_row(hashes, rows),
    }


def _hash_anchors(rule: SpanRule, piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
    """Yield each run of windows sharing an anchor, with its hash. Ties use the leftmost anchor."""
    words = _word_hashes(piece["text"])
    anchor_size = rule.passage_words // 3 + 1
    starts = concat_ranges(
        words.starts, np.maximum(words.lengths - rule.passage_words + 1, 0)
    )
    hashes = _rolling_hashes(words.values, anchor_size)
    rolling_min = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(rule.passage_words - anchor_size + 1):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    anchors = (rolling_min[starts] & _LOW_32_BITS_MASK).view(np.int64)
    runs = run_offsets(anchors)
    run_starts = starts[runs[:-1]]
    rows = words.row_at(run_starts)
    yield {
        "hash": hashes[anchors[runs[:-1]]].view(np.int64),
        **take_columns(piece, TEXT_KEY, rows),
        "start": run_starts - words.offsets[rows],
        "length": np.diff(runs),
    }


def _hash_windows(rule: SpanRule, piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
    """Hash the candidate ``windows`` like :func:`_hash_spans`, with positions measured in words."""
    words = _word_hashes(piece["text"])
    windows = piece["windows"]
    run_starts, run_lengths = (
        RaggedArray.of_lists(windows.flatten()).values.reshape(-1, 2).T
    )
    starts = np.sort(
        concat_ranges(
            np.repeat(words.starts, windows.value_lengths()) + run_starts, run_lengths
        )
    )
    hashes = _rolling_hashes(words.values, rule.passage_words)[starts].view(np.int64)
    rows = words.row_at(starts)
    yield {
        "hash": hashes,
        **take_columns(piece, TEXT_KEY, rows),
        "start": starts - words.offsets[rows],
        "length": np.full(len(starts), rule.passage_words),
        "again": _is_repeat_in_row(hashes, rows),
    }


def _word_hashes(texts: pa.Array) -> RaggedArray:
    words = [
        " ".join((text or "").split()).encode().split() for text in texts.to_pylist()
    ]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
    )
    return RaggedArray(
        hashes, lengths_to_offsets(list(map(len, words))).astype(np.int64)
    )


def _rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine each sliding window of ``window_size`` hashes into a single hash."""
    for step in _doubling_steps(window_size):
        hashes = splitmix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
    return hashes


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield increments that grow a window from 1 to ``window_size``, at most doubling each time."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        yield step
        current_size += step


def _is_repeat_in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occurred earlier in the same row."""
    order = np.argsort(hashes, kind="stable")
    is_repeat = np.zeros(len(order), bool)
    is_repeat[order[1:]] = (np.diff(hashes[order]) == 0) & (np.diff(rows[order]) == 0)
    return is_repeat


def _remove_marked_spans(rule: SpanRule, marked: pa.StructArray) -> pa.Array:
    texts = []
    sentence_counts = []
    removed_counts = []
    passage_lists = marked.field("passages")
    positions = RaggedArray.of_lists(passage_lists.flatten())
    positions = positions.joined(
        lengths_to_offsets(passage_lists.value_lengths().fill_null(0).to_numpy())
    )
    rows = zip(
        marked.field("text").to_pylist(), marked.field("cuts").to_pylist(), positions
    )
    for text, spans, passages in rows:
        parts = sentences = split_sentences(text)
        removed_indices = affected_sentences = {
            i for start, length in spans or () for i in range(start, start + length)
        }
        if len(passages) and len(removed_indices) < len(sentences):
            segments = list(
                _split_at_passage_boundaries(
                    sentences,
                    removed_indices,
                    _coverage_mask(text, passages),
                    rule.min_words,
                )
            )
            parts = [part for _, part, _ in segments]
            removed_indices = {
                i for i, (_, _, is_removed) in enumerate(segments) if is_removed
            }
            affected_sentences = {
                sentence_index
                for sentence_index, _, is_removed in segments
                if is_removed
            }
        texts.append(
            _join_kept_sentences(parts, removed_indices) if removed_indices else text
        )
        sentence_counts.append(len(sentences))
        removed_counts.append(len(affected_sentences))
    columns = [
        pa.array(texts, pa.string()),
        pa.array(sentence_counts),
        pa.array(removed_counts),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_sentences", "n_removed"])


def _coverage_mask(text: str, passages: np.ndarray) -> bytes:
    """Return a per-character mask of the words in ``passages`` and their trailing whitespace."""
    word_lengths = np.fromiter(map(len, _WORD_PATTERN.findall(text)), np.int64)
    starts, lengths = passages.reshape(-1, 2).T
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(word_lengths) + 1)
        for indices in (starts, starts + lengths)
    )
    return np.repeat(
        np.cumsum(start_counts - end_counts)[:-1] > 0, word_lengths
    ).tobytes()


def _split_at_passage_boundaries(
    sentences: Sequence[str],
    removed_indices: set[int],
    coverage_mask: bytes,
    min_words: int,
) -> Iterator[tuple[int, str, bool]]:
    """Split sentences at passage boundaries, yielding ``(sentence_index, text, is_removed)``."""
    end = 0
    for index, sentence in enumerate(sentences):
        flags = coverage_mask[end : (end := end + len(sentence))]
        if index in removed_indices or 0 not in flags or 1 not in flags:
            yield index, sentence, index in removed_indices or 1 in flags
            continue
        for start, stop in pairwise(run_offsets(np.frombuffer(flags, bool)).tolist()):
            part = sentence[start:stop]
            yield index, part, flags[start] == 1 and len(part.split()) >= min_words


def _join_kept_sentences(sentences: Sequence[str], removed_indices: set[int]) -> str:
    """Join the remaining sentences, preserving the line break when only a line's end is removed."""
    retained: list[str] = []
    for index, sentence in enumerate(sentences):
        if index not in removed_indices:
            retained.append(sentence)
        elif (
            retained
            and "\n" in _trailing_whitespace(sentence)
            and "\n" not in _trailing_whitespace(retained[-1])
        ):
            retained[-1] = retained[-1].rstrip() + _trailing_whitespace(sentence)
    text = "".join(retained)
    return text.rstrip() if len(sentences) - 1 in removed_indices else text


def _trailing_whitespace(sentence: str) -> str:
    return sentence[len(sentence.rstrip()) :]
