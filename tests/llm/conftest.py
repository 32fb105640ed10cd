import pytest
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from linkgraph.llm.vocabulary import _byte_letters

#: A vocabulary made up for the tests: all bytes, a few merges, one special token.
MERGES = [("t", "h"), ("th", "e"), ("Ġ", "the"), ("a", "b"), ("ab", "ab"), ("Ã", "©"), ("1", "2"), ("Ġ", "a"), ("e", "r")]


@pytest.fixture(scope="session")
def vocabulary() -> bytes:
    letters = sorted(_byte_letters(), key=_byte_letters().get)
    tokens = letters + ["".join(pair) for pair in MERGES]
    tokenizer = Tokenizer(BPE({t: i for i, t in enumerate(tokens)}, MERGES))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens([AddedToken("<|end|>", normalized=False, special=True)])
    return tokenizer.to_str().encode()


@pytest.fixture
def docs(spark):
    """Documents from (id, text) pairs, with columns whose names clash with results."""

    def make(rows):
        made = [(i, text, "x", -1, 7) for i, text in rows]
        return spark.createDataFrame(made, "doc_id bigint, text string, spans string, n_tokens int, n_links int")

    return make


ODD_TEXTS = [
    (1, "the thermal abab ab\n\n  the 1212 é"),
    (2, None),
    (3, ""),
    (4, "abab" * 700),
    (5, "the <|end|> there <|end|>"),
    (5, "the <|end|> there <|end|>"),
    (None, "日本語 the ab"),
    (-7, "   \t\n "),
]
