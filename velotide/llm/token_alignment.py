"""Align the tokens that two tokenizers make of the same texts.

Each tokenizer's tokens cover the bytes of a text, which gives a sparse matrix of tokens by bytes.
The product of one matrix with the other's transpose holds the bytes that two tokens share, so its
entries are the links between overlapping tokens. Where tokens of both end at the same byte, the
text falls into groups; the product of the token-by-group matrices links all tokens of a group.

How often two token ids are linked in the whole corpus tells which ids stand for each other. Most
links belong to few pairs of ids. The pairs above a frequency that only a bounded number can reach
are sent to every task; links of rarer pairs meet their counts in a join without hot keys.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.llm.csr import Csr
from velotide.llm.storage import Workspace
from velotide.llm.words import text_slices

#: At most so many pairs of ids are sent to every task, as 17 bytes each.
FREQUENT_PAIRS = 1_000_000
#: Links that a task gathers before it counts them.
_GATHERED = 1_000_000
#: Tokens that are aligned at once; the tokens of one text stay together.
_TOKENS_AT_ONCE = 60_000
#: How byte-level vocabularies split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_TOKENS = "row long, doc_id {id}, a array<int>, b array<int>"


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, as
    the letters from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE tokenizer from the content of its JSON file. A text gets a leading space."""

    def __init__(self, content: bytes):
        letters = _byte_letters()
        description = json.loads(content)
        special = {t["content"] for t in description["added_tokens"]}
        vocabulary = {t: i for t, i in description["model"]["vocab"].items() if t not in special}
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items()}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self._fast = tiktoken.Encoding("pairs", pat_str=_SPLIT, mergeable_ranks=ranks,
                                       special_tokens={})
        self._content = content

    @cached_property
    def _whole(self) -> tokenizers.Tokenizer:
        whole = tokenizers.Tokenizer.from_str(self._content.decode())
        whole.encode_special_tokens = True
        return whole

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + t) for t in texts]

    def _encode(self, text: str) -> list[int]:
        try:
            return self._fast.encode_ordinary(text)
        except BaseException as error:
            # The fast encoder panics on very long white space; a panic is no Exception.
            if type(error).__name__ != "PanicException":
                raise
            return self._whole.encode(text, add_special_tokens=False).ids


class SentencePieces:
    """A SentencePiece tokenizer, which puts a space before a text itself."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(self._model.get_piece_size())
        self.pieces = [bytes([int(p[3:-1], 16)]) if self._model.is_byte(i)
                       else p.replace("▁", " ").encode()
                       for i, p in zip(ids, map(self._model.id_to_piece, ids))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def _load(kind: type, content: bytes) -> tuple[Callable, pa.Array]:
    tokenizer = kind(content)
    return tokenizer.encode, pa.array(tokenizer.pieces, pa.large_binary())


def _same_bytes(ids: pa.Array, pieces: pa.Array, data: np.ndarray, borders: np.ndarray) -> list[bool]:
    """Whether each row's tokens spell a space and the row's text."""
    spelt = pieces.take(ids.flatten())
    ends = np.frombuffer(spelt.buffers()[1], np.int64)[ids.offsets.to_numpy()].tolist()
    content = memoryview(spelt.buffers()[2] or b"").cast("B")
    want, at = memoryview(data), borders.tolist()
    return [b - a == d - c + 1 and content[a] == 32 and content[a + 1:b] == want[c:d]
            for a, b, c, d in zip(ends, ends[1:], at, at[1:])]


def _encoder(files: list[bytes]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = [_load(kind, content) for kind, content in zip((BytePairs, SentencePieces), files)]
        for batch in batches:
            for row, data, borders in text_slices(batch.column(2)):
                some = batch.slice(row, len(borders) - 1)
                texts = [t or "" for t in some.column(2).to_pylist()]
                ids = [pa.array(encode(texts), pa.list_(pa.int32())) for encode, _ in loaded]
                fit = np.diff(borders) > 0
                for tokens, (_, pieces) in zip(ids, loaded):
                    fit &= _same_bytes(tokens, pieces, data, borders)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), *(_only(t, fit) for t in ids)],
                    names=["row", "doc_id", "a", "b"])
    return run


def encode(documents: DataFrame, byte_pairs: str, sentence_pieces: str) -> DataFrame:
    """Token ids of every text by both tokenizers: ``row, doc_id, a, b``.

    The arguments are paths of vocabulary files, read here and sent to the tasks. A text that is
    null or empty, or that one of the tokenizers cannot spell byte for byte, has no tokens.
    """
    files = []
    for path in (byte_pairs, sentence_pieces):
        with open(path, "rb") as file:
            files.append(file.read())

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(_encoder(files), _TOKENS.format(id=rows.schema["doc_id"].dataType.simpleString()))


def _only(lists: pa.Array, keep: np.ndarray) -> pa.Array:
    """The lists with those emptied that are not to ``keep``."""
    if keep.all():
        return lists
    return pa.array([x if k else [] for x, k in zip(lists.to_pylist(), keep)], lists.type)


@dataclass
class Alignment:
    """Tokens of some texts, end to end, by two tokenizers.

    ``a`` and ``b`` are the lengths of the tokens in bytes. Both cover the same bytes.
    """

    a: np.ndarray
    b: np.ndarray

    def __post_init__(self) -> None:
        self.a_ends, self.b_ends = np.cumsum(self.a), np.cumsum(self.b)
        #: Bytes at which tokens of both end, and the group of each token.
        self.ends = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)
        self.a_group = np.searchsorted(self.ends, self.a_ends)
        self.b_group = np.searchsorted(self.ends, self.b_ends)

    def overlaps(self) -> Csr:
        """Bytes that each token of the first tokenizer (row) shares with each of the second."""
        return Csr.incidence(self.a) @ Csr.incidence(self.b).transpose()

    def members(self) -> tuple[Csr, Csr]:
        """Both tokenizers' tokens by group: one row per group."""
        return tuple(Csr.incidence(np.bincount(g, minlength=len(self.ends)))
                     for g in (self.a_group, self.b_group))

    def shared_groups(self) -> Csr:
        """Ones where tokens of both tokenizers lie in one group."""
        a, b = self.members()
        return a.transpose() @ b


def _aligned(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]
             ) -> Iterator[tuple[int, list[np.ndarray], list[np.ndarray], Alignment]]:
    """Cut a batch of ``encode`` into runs of rows: first row, ids, borders of rows, alignment."""
    pa.default_memory_pool().release_unused()  # what the last batch took
    lists = [batch.column(batch.schema.get_field_index(c)) for c in "ab"]
    borders = [x.offsets.to_numpy().astype(np.int64) for x in lists]
    ids = [x.flatten().to_numpy() for x in lists]
    borders = [b - b[0] for b in borders]
    row = 0
    while row < len(batch):
        end = int(np.searchsorted(borders[0], borders[0][row] + _TOKENS_AT_ONCE, "right")) - 1
        end = min(max(end, row + 1), len(batch))
        own = [i[b[row]:b[end]] for i, b in zip(ids, borders)]
        yield (row, own, [b[row:end + 1] - b[row] for b in borders],
               Alignment(*(s[i] for s, i in zip(sizes, own))))
        row = end


def _pairs(own: list[np.ndarray], links: Csr) -> np.ndarray:
    """The pair of ids of every link: the second tokenizer's id in the upper half."""
    return own[1][links.column].astype(np.int64) << 32 | own[0][links.rows()]


def _count_pairs(sizes: tuple[np.ndarray, np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, own, _, aligned in _aligned(batch, sizes):
                held.append(_pairs(own, aligned.overlaps()))
                n += len(held[-1])
                if n >= _GATHERED:
                    yield _counted(held)
                    held, n = [], 0
        if n:
            yield _counted(held)
    return run


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    pair, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])


@lru_cache(maxsize=1)
def _numbers(top: int) -> pa.Array:
    """Every id followed by each of the marks that can come after it in a list of groups."""
    return pa.array([f"{i}{mark}".encode() for i in range(top) for mark in (",", "|", ";", "")],
                    pa.large_binary())


def _group_digests(own: list[np.ndarray], borders: list[np.ndarray], aligned: Alignment,
                   top: int) -> list[str]:
    """SHA-256 of each row's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    a_rows, b_rows = (m.start for m in aligned.members())
    written = np.empty(len(own[0]) + len(own[1]), np.int64)
    last = np.zeros(len(own[0]), np.int64)
    last[a_rows[1:] - 1] = 1
    written[np.arange(len(own[0])) + b_rows[aligned.a_group]] = own[0] * np.int64(4) + last
    last = np.zeros(len(own[1]), np.int64)
    last[b_rows[1:] - 1] = 2
    last[borders[1][1:][np.diff(borders[1]) > 0] - 1] = 3
    written[np.arange(len(own[1])) + a_rows[aligned.b_group + 1]] = own[1] * np.int64(4) + last
    text = _numbers(top).take(pa.array(written))
    edges = np.frombuffer(text.buffers()[1], np.int64)[borders[0] + borders[1]].tolist()
    content = memoryview(text.buffers()[2] or b"")
    return [hashlib.sha256(content[x:y]).hexdigest() if y > x else ""
            for x, y in zip(edges, edges[1:])]


def _summarise(sizes: tuple[np.ndarray, np.ndarray], known: tuple[np.ndarray, ...]) -> Callable:
    """Figures of every row, with the links of the ``known`` pairs summed up and the others listed."""
    pairs, counts, best = known
    top = max(map(len, sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own, borders, aligned in _aligned(batch, sizes):
                links = aligned.overlaps()
                pair = _pairs(own, links)
                at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
                found = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
                edges = links.start[borders[0]]
                total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x, dtype=np.int64)))[edges])
                at = at[found]
                value, top_value = np.zeros(len(pair), np.int64), np.zeros(len(pair), np.int64)
                value[found], top_value[found] = counts[at], best[at]
                a_in, b_in = (np.diff(m.start) for m in aligned.members())
                ends = np.concatenate(([0], aligned.a_ends))[borders[0]]
                groups = np.searchsorted(aligned.ends, ends, "right")
                in_groups = np.concatenate(([0], np.cumsum(a_in * b_in)))[groups]
                rare = np.concatenate(([0], np.cumsum(~found)))[edges].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, len(borders[0]) - 1) for i in (0, 1)]
                    + [pa.array(x) for x in (
                        np.diff(borders[0]), np.diff(borders[1]), np.diff(groups), np.diff(edges),
                        np.diff(in_groups), total(top_value), total(value),
                        _group_digests(own, borders, aligned, top))]
                    + [pa.ListArray.from_arrays(pa.array(rare), pa.array(pair[~found]))],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links",
                           "n_best", "count_sum", "groups_sha256", "rare"])
    return run


def align_tokens(documents: DataFrame, byte_pairs: str, sentence_pieces: str,
                 frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, one row for each row given.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups ``n_groups``, of links
    between overlapping tokens ``n_links`` and between tokens of one group ``n_group_links``. The
    count of a link is how many links of the corpus join its two ids: ``count_sum`` adds the counts
    up, ``n_best`` is the number of links whose count is the highest of their second id.
    ``groups_sha256`` digests the groups.

    Null and empty texts, and those that a tokenizer changes, have zeros and an empty digest.
    Repeated rows count each. Columns other than ``doc_id`` and ``text`` are ignored. The result
    does not depend on ``frequent_pairs``, which bounds what is sent to every task.
    """
    work = Workspace(documents.sparkSession, "token_alignment")
    tokens = work.keep(encode(documents, byte_pairs, sentence_pieces), "tokens")
    sizes = tuple(piece_sizes(kind, path) for kind, path in (
        (BytePairs, byte_pairs), (SentencePieces, sentence_pieces)))
    found = tokens.select("a", "b").mapInArrow(_count_pairs(sizes), "pair long, n long")
    counts = work.keep(found.groupBy("pair").agg(F.sum("n").alias("n")), "counts")
    second = F.shiftright("pair", 32)
    highest = counts.groupBy(second.alias("second")).agg(F.max("n").alias("highest"))
    counts = work.keep(counts.withColumn("second", second).join(highest, "second")
                       .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "best")

    # No more than ``frequent_pairs`` pairs can have this share of all links each.
    links = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > links // frequent_pairs
    known = counts.where(frequent).orderBy("pair").toArrow()
    known = tuple(known.column(c).to_numpy() for c in ("pair", "n", "best"))
    figures = ("n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum")
    doc_id = tokens.schema["doc_id"].dataType.simpleString()
    partial = work.keep(tokens.mapInArrow(
        _summarise(sizes, known), f"row long, doc_id {doc_id}, {' long, '.join(figures)} long, "
                                  "groups_sha256 string, rare array<long>"), "partial")
    rest = (partial.select("row", F.explode("rare").alias("pair"))
            .join(counts.where(~frequent), "pair").groupBy("row")
            .agg(F.sum("n").alias("more"), F.count_if("best").alias("more_best")))
    added = lambda figure, more: (F.col(figure) + F.coalesce(more, F.lit(0))).alias(figure)
    return partial.join(rest, "row", "left").select(
        "doc_id", *figures[:5], added("n_best", "more_best"), added("count_sum", "more"),
        "groups_sha256")


def piece_sizes(kind: type, path: str) -> np.ndarray:
    """Bytes of every token of a vocabulary file."""
    with open(path, "rb") as file:
        return np.array([len(p) for p in kind(file.read()).pieces], np.int64)
