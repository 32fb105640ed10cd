import base64
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from linkgraph.llm.byte_bpe import decode_ids, encode_texts, round_trip
from linkgraph.llm.packing import OpenSequences, encode, pack_documents
from linkgraph.llm.token_counts import count_tokens, whole_tokens
from linkgraph.llm.vocabulary import SPLIT_PATTERN, json_ranks
from tests.llm.conftest import ODD_TEXTS


def test_encode_and_decode_match_the_library(docs, vocabulary):
    ranks, _ = json_ranks(vocabulary)
    lines = b"\n".join(base64.b64encode(token) + b" %d" % i for token, i in ranks.items())
    library = tiktoken.Encoding("made", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_ids(encode_texts(docs(ODD_TEXTS), lines), lines).collect()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in ODD_TEXTS]
    got = [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.decoded)) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert encode_texts(docs([]), lines).count() == 0
    assert sorted(round_trip(docs(ODD_TEXTS), lines).collect(), key=str) == sorted(rows, key=str)


def test_counts_match_the_library(docs, vocabulary):
    library = Tokenizer.from_str(vocabulary.decode())
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in ODD_TEXTS]
    got = [tuple(r) for r in count_tokens(docs(ODD_TEXTS), vocabulary).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {"the", " the", "abab"} <= set(whole_tokens(vocabulary))
    assert count_tokens(docs([]), vocabulary).count() == 0


def test_sequences_hold_every_token_without_gaps(docs, vocabulary):
    library = Tokenizer.from_str(vocabulary.decode())
    rows = [(i, t) for i, t in ODD_TEXTS if i is not None]
    rows = list(dict(rows).items())
    placed = pack_documents(docs(rows), vocabulary, end_id=2, capacity=64, open_sequences=2).toPandas()
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own, reached = placed[placed.doc_id == doc_id].sort_values("piece"), 0
        for number, piece in enumerate(own.itertuples()):
            assert (piece.piece, piece.start) == (number, reached)
            assert number == 0 or piece.length == 64
            reached += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : reached].tobytes())
        assert reached == len(ids)
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 64
    assert pack_documents(docs([]), vocabulary).count() == 0


def test_pieces_go_where_they_fit_best_and_the_fullest_closes():
    open_ = OpenSequences(10, 2)
    assert [open_.place(n) for n in (6, 7, 3, 8, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    open_ = OpenSequences(10, 2)
    assert [open_.place(n) for n in (6, 8, 9)] == [(0, 0), (1, 0), (2, 0)]
    assert open_.open_numbers() == {0, 2}


def test_long_runs_of_white_space_encode_like_the_library(vocabulary):
    library = Tokenizer.from_str(vocabulary.decode())
    blanks = " " * 100_000 + "\n" * 20_000
    for text in (f"the{blanks}the", f"{blanks}<|end|>{blanks}", blanks, f"a {blanks} é{blanks}\tab"):
        assert encode(text, vocabulary).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encode(" " * 2_000_000 + "x", vocabulary)) == 2_000_001
