"""Tokenizer operators against the libraries' own results and plain counting."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from squadstats.llm import alignment, pieces

# Made up for the test: texts that tokenizers may trip over.
TEXTS = [
    None,
    "",
    " ",
    "   ",
    "The cat sat.\nThe cat  sat again. ",
    "The cat sat.\nThe cat  sat again. ",
    "▁marked▁ text",
    "<s> <0x0A> <|endoftext|> </s>",
    "\x00\x1c\n\x1c café 漢字 🙂🙂　\xa0x\r\n\t",
    "a" * 20_001,
    "x" + " " * 5_000 + "\n" * 5_000 + " y",
    "won't we'll 1234567 !!!???",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return {name: os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, pieces string, alignment string").repartition(3)


def test_pieces_are_those_of_the_library(docs, files):
    library = SentencePieceProcessor(model_file=files["piece_bpe_32k.model"])
    encoded = pieces.encode_texts(docs, files["piece_bpe_32k.model"])
    found = {r.doc_id: r for r in pieces.decode_pieces(encoded, files["piece_bpe_32k.model"]).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert found[i].pieces == ids
        assert found[i].decoded == (library.decode(ids) if ids else "")
        assert found[i].decoded == (text or "").replace("▁", " ")
        assert found[i].text == text
    assert pieces.encode_texts(docs.limit(0), files["piece_bpe_32k.model"]).count() == 0


def test_a_full_piece_table_starts_anew(files):
    model = pieces.read_model(files["piece_bpe_32k.model"])
    texts = ["one two three", "three two one " * 3, "four"]
    small = pieces.PieceTable(model, most_letters=0)
    for _ in range(2):
        assert [ids.tolist() for ids in small.encode(texts)] == pieces.load_pieces(model).encode(texts)


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_common_places_are_an_intersection(one, other):
    one, other = sorted(one), sorted(other)
    in_one, in_other = alignment.common_places(one, other)
    assert [one[i] for i in in_one] == [other[i] for i in in_other] == sorted(set(one) & set(other))


def byte_tokens(files):
    """Byte-level BPE ids and their bytes, from the vocabulary's printable form."""
    tokenizer = Tokenizer.from_file(files["byte_bpe_50k.json"])
    tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return tokenizer, lambda i: bytes(byte_of[c] for c in tokenizer.id_to_token(i))


def groups_of(text, files):
    """Groups of one text, by comparing all ends."""
    library = SentencePieceProcessor(model_file=files["piece_bpe_32k.model"])
    tokenizer, a_bytes = byte_tokens(files)

    def b_bytes(i):
        piece = library.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode()

    whole = (" " + (text or "")).encode()
    sides = [(tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes), (library.encode(text or ""), b_bytes)]
    if not text or any(b"".join(map(f, ids)) != whole for ids, f in sides):
        return []
    stops = [np.cumsum([len(f(i)) for i in ids]).tolist() for ids, f in sides]
    common = sorted(set(stops[0]) & set(stops[1]))
    cuts = [[0, *(s.index(end) + 1 for end in common)] for s in stops]
    return [
        tuple(ids[cut[g] : cut[g + 1]] for (ids, _), cut in zip(sides, cuts)) for g in range(len(common))
    ]


def test_groups_and_links_match_plain_counting(docs, files):
    tokenizers = files["byte_bpe_50k.tiktoken"], files["piece_bpe_32k.model"]
    found = {r.doc_id: r.alignment for r in alignment.align_tokens(docs, *tokenizers).collect()}
    counted = alignment.count_links(docs, *tokenizers, summary=alignment.write_groups)
    assert counted.columns == ["doc_id", "pieces", "alignment", "links"]
    linked = {r.doc_id: r.links for r in counted.collect()}
    expected = [groups_of(text, files) for text in TEXTS]
    written = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups) for groups in expected]
    assert [alignment.write_groups(*(np.array(part, int) for part in found[i])) for i in range(len(TEXTS))] == written
    links = [
        sum((Counter({(x, y): n * m for x, n in Counter(a).items() for y, m in Counter(b).items()}) for a, b in groups), Counter())
        for groups in expected
    ]
    holders = Counter(pair for pairs in links for pair in pairs)
    highest = {a: max(n for (x, _), n in holders.items() if x == a) for a, _ in holders}
    for i, pairs in enumerate(links):
        assert tuple(linked[i]) == (
            sum(len(a) for a, _ in expected[i]),
            sum(len(b) for _, b in expected[i]),
            len(expected[i]),
            written[i],
            pairs.total(),
            sum(n for pair, n in pairs.items() if holders[pair] == highest[pair[0]]),
            sum(n * holders[pair] for pair, n in pairs.items()),
        )
    assert alignment.count_links(docs.limit(0), *tokenizers).count() == 0
