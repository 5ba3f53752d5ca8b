import zlib
from array import array
from collections import defaultdict

import pytest
from tables import ODD, documents, read
from tokenizers import Tokenizer

from tickvault.llm import packing


def check(docs, packed, size=2048):
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    want = defaultdict(list)
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        want[row.doc_id].append(ids)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == want.keys()
    for doc_id, texts in want.items():
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        assert sum(r.length for r in own) == sum(map(len, texts))
        assert all(any(len(t) == r.doc_tokens for t in texts) for r in own)
        for r in own:
            parts = [array("I", t[r.start : r.start + r.length]).tobytes() for t in texts]
            assert r.ids_crc32 in {zlib.crc32(p) for p in parts}
        if len(texts) == 1:
            ends = [r.start + r.length for r in own]
            assert [r.start for r in own] == [0, *ends[:-1]]
    for places in windows.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at and length > 0
            at += length
        assert at <= size
    return sum(len(t) for ts in want.values() for t in ts), len(windows)


def test_every_token_is_packed_once_with_little_padding(spark, data_dir):
    docs = read(spark, data_dir + "/sf0.01", "documents")
    tokens, windows = check(docs, packing.pack(docs.coalesce(1), packing.tokenizer_path()))
    assert tokens / (windows * 2048) > 0.99


def test_odd_rows(spark):
    docs = documents(spark, [*ODD, (8, "<|endoftext|> A <|ENDOFTEXT|>"), (9, "it's MR. 3.5,, x., ,")])
    check(docs, packing.pack(docs, packing.tokenizer_path()))
    assert packing.pack(docs.limit(0), packing.tokenizer_path()).count() == 0


@pytest.mark.parametrize("windows", [1, 3, 7])
def test_differencing_keeps_all_members_and_evens_loads(windows):
    sizes = [(i * 37) % 101 + 1 for i in range(60)]
    shares = packing.differencing(sizes, windows)
    assert sorted(i for _, members in shares for i in members) == list(range(60))
    assert all(load == sum(sizes[i] for i in members) for load, members in shares)
    assert len(shares) == windows and max(shares)[0] - min(shares)[0] <= 3
