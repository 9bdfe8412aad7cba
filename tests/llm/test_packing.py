import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from attrition.llm import packing
from attrition.llm.tokens import WordTokenizer, read_definition


@pytest.fixture(scope="module")
def definition():
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


#: Texts made up for the test.
ODD_TEXTS = ["", None, " \n ", "Hello, World!!  it's 42", "naïve café ́x", "<|endoftext|> a", "\x1c\x85 b", "字字 🙂", "long words " * 9000, "a" * 5000]


def test_ids_are_those_of_the_tokenizer(definition):
    whole = Tokenizer.from_str(definition)
    found = WordTokenizer(definition).encode([None if t is None else t.encode() for t in ODD_TEXTS * 2])
    for text, ids in zip(ODD_TEXTS * 2, found):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_a_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError):
        WordTokenizer(read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def test_every_piece_has_its_own_place():
    random.seed(3)
    lengths = [min(100, int(random.expovariate(0.03)) + 1) for _ in range(5000)]
    patterns = packing.shortest_pack_first(Counter(lengths), 100)
    places, ranks, used = packing.Places(patterns), Counter(), defaultdict(list)
    for length in lengths:
        sequence, offset = places.find(np.array([length]), np.array([ranks[length]]))
        ranks[length] += 1
        used[int(sequence[0])].append((int(offset[0]), length))
    for held in used.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 100
    assert len(used) == sum(p.count for p in patterns) <= 1.02 * sum(lengths) / 100 + 1


def test_documents_come_back_from_their_pieces(spark, definition):
    rows = [(i, t, 1, 2) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 1, 2), (3, "again", 1, 2), (3, "again", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, length int").repartition(3)
    pieces = packing.pack_documents(docs, definition, capacity=256).collect()
    whole, expected = Tokenizer.from_str(definition), Counter()
    for doc, text, *_ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for at in range(0, len(ids), 256):
            part = ids[at : at + 256]
            expected[doc, at, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    assert Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in pieces) == expected
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in sequences.values():
        assert [o for o, _ in sorted(held)] == np.cumsum([0] + [n for _, n in sorted(held)])[:-1].tolist()
        assert sum(n for _, n in held) <= 256


def test_empty_table(spark, definition):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0
