"""Token ids, token files, packing and subword pieces, against the tokenizer libraries."""

import gc
import os
import random
import weakref

import numpy as np
from tokenizers import Tokenizer

from roadgauge.llm.encoding import TokenEncoder
from roadgauge.llm.packing import pack_documents
from roadgauge.llm.subwords import PrefixEncoder, encode_pieces
from roadgauge.llm.token_files import EliasFano, read_documents, read_token_files, write_token_files


def expected(tokenizers, docs):
    t = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    return sorted(((-1 if r.doc_id is None else r.doc_id), [*t.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs.collect())


def test_encoder_equals_library(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    ours, theirs = TokenEncoder(path), Tokenizer.from_file(path)
    random.seed(1)
    parts = ["the", " cat", "'s", "  ", "\n", "\t", "é", "ß", "²", "42", "<|endoftext|>", "!?", "\xa0", "中", "…", " "]
    for _ in range(2000):
        text = "".join(random.choices(parts, k=12))
        assert ours.ids(text, 0).tolist() == [*theirs.encode(text, add_special_tokens=False).ids, 0]


def test_elias_fano_round_trip():
    for values in ([0], [5], [0, 0, 0], np.cumsum(np.random.default_rng(0).integers(0, 900, 1000))):
        coded = EliasFano.of(np.array(values))
        assert coded.values().tolist() == list(values) == [coded.select(i) for i in range(len(values))]


def test_token_files_round_trip(spark, odd_docs, tokenizers, tmp_path):
    write_token_files(odd_docs, str(tmp_path / "ids"), os.path.join(tokenizers, "byte_bpe_50k.json"), block_tokens=50)
    rows = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    got = [((-1 if r.doc_id is None else r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert got == expected(tokenizers, odd_docs)
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows][:-1]]).tolist()


def test_packing_keeps_every_id(odd_docs, tokenizers):
    rows = pack_documents(odd_docs.coalesce(1), os.path.join(tokenizers, "byte_bpe_50k.json"), capacity=64).collect()
    ids, windows = {}, {}
    for r in sorted(rows, key=lambda r: (r.start, r.sequence_id)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(x for v in ids.values() for x in v) == sorted(x for _, v in expected(tokenizers, odd_docs) for x in v)
    assert ids[5] == dict(expected(tokenizers, odd_docs))[5]
    for w in windows.values():
        w.sort()
        assert [o for o, _ in w] == np.cumsum([0, *[n for _, n in w][:-1]]).tolist()
    assert sum(sum(n for _, n in w) < 64 for w in windows.values()) <= 1


def test_pieces_equal_library(odd_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    with open(path, "rb") as f:
        encoder = PrefixEncoder(f.read())
    random.seed(2)
    parts = [*random.sample(sorted(encoder.scores), 3000), " ", "  ", "\n", "\x00", "🤔", "<0x41>", "².", "▁"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=8))
        assert encoder.encode(text).tolist() == encoder.library.encode(text)
    for r in encode_pieces(odd_docs, path).collect():
        assert r.decoded == encoder.library.decode(r.ids or [])
    assert odd_docs.count() == encode_pieces(odd_docs, path).count() and encode_pieces(odd_docs.limit(0), path).count() == 0


def test_encoder_is_freed_with_its_automaton(tokenizers):
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        encoder = PrefixEncoder(f.read())
    encoder.encode("A few words.")
    seen = weakref.ref(encoder)
    encoder.automaton.clear()
    del encoder
    gc.collect()
    assert seen() is None


def test_single_documents_are_found(spark, odd_docs, tokenizers, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(odd_docs, path, os.path.join(tokenizers, "byte_bpe_50k.json"), block_tokens=20)
    every = sorted((r.doc_id, r.n_tokens, bytes(r.ids)) for r in read_token_files(spark, path).collect() if r.doc_id in (1, 5, 6))
    assert sorted((r.doc_id, r.n_tokens, bytes(r.ids)) for r in read_documents(spark, path, [5, 6, 1, 77]).collect()) == every
    assert len(every) == 4 and read_documents(spark, path, []).count() == 0
