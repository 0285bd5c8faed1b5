import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripwright.llm import tokens
from tripwright.llm.packing import best_cuts, pack_documents
from tripwright.llm.tokens import encoder, tokenizer_path


def check(docs, length=1024):
    """Rebuilds every document from its pieces and every sequence from its rows."""
    plain = Tokenizer.from_file(tokenizer_path())
    rows = pack_documents(docs, length).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids)
        sequences[r.sequence_id].append((r.offset, len(ids)))
        pieces[r.doc_id].append((r.start, r.doc_tokens, ids.tolist()))
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(plain.encode(r.text or "", add_special_tokens=False).ids + [0])
    assert set(texts) == set(pieces)
    for doc, wanted in texts.items():
        if len(wanted) == 1:
            got = [i for _, _, ids in sorted(pieces[doc]) for i in ids]
            assert got == wanted[0] and {n for _, n, _ in pieces[doc]} == {len(got)}
        assert sum(len(ids) for _, _, ids in pieces[doc]) == sum(map(len, wanted))
    used = sum(n for parts in sequences.values() for _, n in parts)
    return used, len(sequences)


@pytest.mark.parametrize("batch_bytes", [4_000_000, 3_000])
def test_every_id_lies_in_one_piece(odd_documents, monkeypatch, batch_bytes):
    monkeypatch.setattr(tokens.small_batches, "__defaults__", (batch_bytes,))
    used, sequences = check(odd_documents.coalesce(1))
    assert used > 0.93 * 1024 * sequences
    check(odd_documents, 128)


def test_repeated_and_missing_ids(clashing_documents, no_documents):
    check(clashing_documents)
    assert pack_documents(no_documents).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(200):
        places = np.array(sorted({0, *rng.sample(range(1, 40), 8), 40}))
        prices = np.array([0] + [rng.choice([0, 2, 5]) for _ in places[1:]])
        length = max(int(np.diff(places).max()), 12)

        def cost(cuts):
            sizes = np.diff(cuts)
            if (sizes > length).any():
                return 10**9
            return int((length - sizes).sum() + sum(prices[np.searchsorted(places, cuts[1:])]))

        inner = places[1:-1].tolist()
        best = min(cost([0, *c, 40]) for k in range(len(inner) + 1) for c in itertools.combinations(inner, k))
        assert cost(best_cuts(places, prices, length, last=True)) == best


def test_ids_equal_those_of_the_tokenizers_library():
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1c", " ", " ", "　", "a", "word", "It's", "we'LL", "12", "é", "漢字", "😀", "!?", ".", "<|endoftext|>", "\x00", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    got = encoder(tokenizer_path()).encode(pa.array([None, *texts]).slice(1), 0)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        assert got.ids[got.offsets[k] : got.offsets[k + 1]].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0], repr(text)
