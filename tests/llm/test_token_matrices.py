import gc
import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from attrition.llm import tokens
from attrition.llm.token_matrices import OpenRows, best_fit_decreasing, token_matrices
from attrition.llm.tokens import WordTokenizer, read_definition


def test_the_tree_finds_the_least_sufficient_space():
    random.seed(4)
    rows, held = OpenRows(50), []
    for i in range(3000):
        if random.random() < 0.5 or not held:
            space = random.randint(0, 50)
            rows.add(i, space)
            held.append(space)
        else:
            least = random.randint(1, 50)
            expected = min((s for s in held if s >= least), default=None)
            found = rows.take(least)
            assert (found and found[1]) == expected
            if found:
                held.remove(expected)


def test_rows_never_overflow():
    random.seed(5)
    lengths = [random.randint(1, 100) for _ in range(2000)]
    used = defaultdict(int)
    for (row, offset), length in sorted(zip(best_fit_decreasing(lengths, 100), lengths)):
        assert offset == used[row]
        used[row] += length
    assert max(used.values()) <= 100 and len(used) <= 1.03 * sum(lengths) / 100


def test_documents_come_back_from_the_matrices(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Texts made up for the test.
    texts = ["", None, "one two", "long words here " * 700, "É!", "one two"]
    docs = spark.createDataFrame([(i * 10**16 if i < 4 else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rows int").repartition(2)
    found = defaultdict(list)
    for m in token_matrices(docs, read_definition(path), width=128).collect():
        ids = np.frombuffer(m["input_ids"], "<u4")
        positions = np.frombuffer(m["position_ids"], "<u2")
        assert len(ids) == len(positions) == m["rows"] * 128
        lengths = np.diff([0, *m["segment_lengths"]])
        for doc, start, at, n in zip(m["doc_ids"], m["doc_starts"], m["segment_starts"], lengths):
            assert positions[at : at + n].tolist() == list(range(n)) and at // 128 == (at + n - 1) // 128
            found[doc].append((start, ids[at : at + n].tolist()))
    whole = Tokenizer.from_file(path)
    expected = defaultdict(list)
    for i, text in enumerate(texts):
        expected[i * 10**16 if i < 4 else None].append([*whole.encode(text or "", add_special_tokens=False).ids, 2])
    assert found.keys() == expected.keys()
    for doc, parts in found.items():
        joined = sum((ids for _, ids in sorted(parts)), [])
        assert sorted(joined) == sorted(sum(expected[doc], []))
        assert doc is None or joined == expected[doc][0]


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_matrices(spark.createDataFrame([], "doc_id long, text string"), read_definition(path)).count() == 0


def test_ids_are_the_tokenizers_own():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, ours = Tokenizer.from_file(path), WordTokenizer(read_definition(path))
    random.seed(9)
    characters = [chr(c) for c in range(1, 0x3000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(random.choice(characters[:200] if i % 2 else characters) for _ in range(30)) for i in range(3000)]
    texts += ["It's 12 o'clock,\u00a0isn't it?", "a\u0301 \u0130 \u1e9e", "DON'T'S"]
    expected = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert ours.encode(t.encode() for t in texts) == expected
    assert ours.encode(t.encode() for t in texts) == expected


def test_encoding_many_new_words_starts_no_garbage_collection():
    encoder = WordTokenizer(read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    texts = [" ".join(f"Word{i}x{j}," for j in range(100)).encode() for i in range(200)]
    started = []
    gc.callbacks.append(lambda phase, info: started.append(phase))
    try:
        encoder.encode(texts)
        during = len(started)
    finally:
        gc.callbacks.pop()
    assert during == 0 and gc.isenabled()


def test_pieces_are_encoded_without_looking_up_where_they_stand(monkeypatch):
    """Positions of ids cost more than the ids, so pieces of words are told apart by the line ends between them."""
    tokenizer = WordTokenizer(read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    text = "Zürich's 42nd señor, xqzvw!? a\nb"
    expected = np.array(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    monkeypatch.setattr(tokens, "_encode_apart", None)
    assert tokenizer.encode([text.encode(), None, b""]) == [expected, b"", b""]
