"""Token alignment against a byte-by-byte comparison. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from velotide.llm import token_alignment
from velotide.llm.csr import Csr

TEXTS = [None, "", "a", " ", "Hello world, it's 2024!", "▁ is changed to a space", "naïve café 日本語 😀",
         "<|endoftext|> <s> <0x41> </s>", "tab\tand\n\nlines  and   blanks", "x" * 3000, " " * 90_000,
         "supercalifragilistic " * 40, "é and é", "\x00\x01\x7f", "Grüße aus Köln & Übersee"]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _slow(texts, paths):
    """Both tokenizers by their own libraries, and links found byte by byte."""
    a_model = Tokenizer.from_file(paths[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    printable = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 256 and b != 173]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    found, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, b_bytes(i)) for i in b_model.encode(text or "")]
        want = (" " + (text or "")).encode()
        if not text or any(b"".join(p for _, p in side) != want for side in (a, b)):
            found.append(([], [], [], []))
            continue
        owner = [[n for n, (_, p) in enumerate(side) for _ in p] for side in (a, b)]
        links = sorted(set(zip(*owner)))
        groups, x, y = [], [], []
        for at in range(len(want)):
            last = [at + 1 == len(want) or own[at] != own[at + 1] for own in owner]
            if last[0]:
                x.append(a[owner[0][at]][0])
            if last[1]:
                y.append(b[owner[1][at]][0])
            if all(last):
                groups, x, y = [*groups, (x, y)], [], []
        found.append((a, b, groups, [(a[i][0], b[j][0]) for i, j in links]))
        counts.update(found[-1][3])
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    rows = []
    for a, b, groups, links in found:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(a), len(b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups),
                     sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


@pytest.mark.parametrize("frequent", [1_000_000, 40, 1])
def test_alignment_matches_byte_by_byte(spark, paths, frequent):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("abc éß 12.\n", k=rng.randint(1, 300))) for _ in range(60)]
    texts += texts[:20]
    ids = [*range(len(texts) - 2), 5, None]
    rows = [(i, t, "other", 1) for i, t in zip(ids, texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string, a int").repartition(3)
    got = token_alignment.align_tokens(frame, *paths, frequent_pairs=frequent).collect()
    assert Counter(map(tuple, got)) == Counter((i, *r) for i, r in zip(ids, _slow(texts, paths)))


def test_no_documents(spark, paths):
    assert token_alignment.align_tokens(
        spark.createDataFrame([], "doc_id long, text string"), *paths).isEmpty()


def test_sparse_product_matches_dense():
    rng = np.random.default_rng(0)
    for shape in ((5, 7, 4), (1, 1, 1), (6, 3, 9)):
        dense = [rng.integers(0, 3, s) * (rng.random(s) < 0.4) for s in (shape[:2], shape[1:])]
        sparse = [Csr(np.concatenate(([0], np.cumsum((m != 0).sum(1)))), np.nonzero(m)[1], m[m != 0],
                      m.shape[1]) for m in dense]
        product = sparse[0] @ sparse[1]
        back = np.zeros((shape[0], shape[2]), int)
        back[product.rows(), product.column] = product.value
        assert (back == dense[0] @ dense[1]).all()


def test_shared_groups():
    aligned = token_alignment.Alignment(np.array([2, 1, 3]), np.array([1, 2, 3]))
    links = aligned.shared_groups()
    assert [*zip(links.rows(), links.column)] == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]
    assert aligned.overlaps().value.tolist() == [1, 1, 1, 3]
