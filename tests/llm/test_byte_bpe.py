import os
import random
import struct

import tiktoken

from attrition.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, PerfectHash, read_ranks, token_ids, token_text


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _expected(texts):
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(_path()), special_tokens={})
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in map(known.encode_ordinary, texts)]


def test_every_key_has_a_place_of_its_own():
    random.seed(1)
    for size in (0, 1, 2, 3, 50, 5000):
        keys = list({random.randbytes(random.randint(0, 9)) for _ in range(size)})
        assert sorted(map(PerfectHash(keys).find, keys)) == list(range(len(keys)))


def test_ids_match_a_known_encoder(spark):
    # Texts made up for the test.
    random.seed(2)
    odd = ["", "  ", "a  b", "a \n b\n\n c ", "I'll've\t'S x'd", "a" * 30_000, "né" * 500, "\x1c \x1d a\x85 b　 c", "   x", "12 345 ½", "👩‍👩‍👧 ok"]
    drawn = ["".join(random.choice("ab \n\t'sté.1 \x1f") for _ in range(40)) for _ in range(500)]
    texts = [*odd, *drawn, *odd]
    encoder = ByteBpe(read_ranks(_path()))
    rows = [(i, t, b"clash") for i, t in enumerate(texts)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary").repartition(3)
    ids = docs.select("doc_id", "text", token_ids(spark, docs["text"], encoder).alias("ids"))
    found = {r["doc_id"]: r for r in ids.withColumn("decoded", token_text(spark, ids["ids"], encoder)).collect()}
    assert [bytes(found[i]["ids"]) for i in range(len(texts))] == _expected(texts)
    assert all(bytes(found[i]["decoded"]).decode() == t for i, t in enumerate(texts))
    assert found[None]["ids"] == found[None]["decoded"] == b""
    assert docs.limit(0).select(token_ids(spark, docs["text"], encoder)).count() == 0


def test_forgotten_words_are_learnt_again(monkeypatch):
    monkeypatch.setattr("attrition.llm.byte_bpe._CACHED_WORDS", 10)
    monkeypatch.setattr("attrition.llm.byte_bpe._CACHED_CHUNKS", 5)
    random.seed(3)
    texts = [" ".join(random.choice(["one", "two,", "xqzj", "four", "erwh", "stnd", "vv"]) + str(i % 9) for _ in range(6)) for i in range(300)]
    encoder = ByteBpe(read_ranks(_path()))
    assert [encoder.encode(t) for t in texts] == _expected(texts)
    assert len(encoder.words) <= 10 and len(encoder.chunks) <= 5


def test_short_and_long_words_merge_alike():
    encoder = ByteBpe(read_ranks(_path()))
    random.seed(3)
    for size in [*range(1, 40), 200]:
        word = "".join(random.choice("aaeinrst é") for _ in range(size)).encode()
        assert encoder._merge_short(word) == encoder._merge_long(word) == encoder.merge(word)


def test_plain_words_are_not_split_again():
    encoder = ByteBpe(read_ranks(_path()))
    split = encoder.pattern
    searched = []

    class Counted:
        def findall(self, text):
            searched.append(text)
            return split.findall(text)

    encoder.pattern = Counted()
    text = "One señor said (one), said señor."
    assert encoder.encode(text) == _expected([text])[0]
    assert searched == ["One", " (one),", " (", " señor."]
