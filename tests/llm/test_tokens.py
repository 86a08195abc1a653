import hashlib
import json
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import byte_bpe, token_counts

# Made-up texts with letters of many scripts, odd white space and special strings.
ODD = [None, "", " ", "a", "  two  spaces \n\n and\tlines\r\n", "É é é ﬁ ½ ² Ⅷ 一二三 ΑΣ ΟΔΟΣ İstanbul ǅ ß", "<|endoftext|>", "x<|endoftext|>y <|startoftext|>",
       "<|END|> don't I'LL we've 'S", "🙂🙃 👩‍👩‍👧", "  x　y\x1c\x1dz\x85", "a" * 500, "ab1" * 90, "!" * 70, " " * 300 + "end", "कि न्‍ 한국어 ไทย"]


def texts():
    rng = random.Random(2)
    signs = "aaeeiot snrlcd'-.,  \néßЖ中0123ABCXYŹ　<|>🙂"
    return ODD + ["".join(rng.choices(signs, k=rng.randint(1, 200))) for _ in range(300)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def rank_library(folder):
    ranks = byte_bpe.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    return ranks, tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_library(spark, folder):
    ranks, library = rank_library(folder)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for row in byte_bpe.encode(docs, ranks).collect():
        text = rows[row.doc_id][1] or ""
        ids = [int.from_bytes(row["ids"][i:i + 4], "little") for i in range(0, len(row["ids"]), 4)]
        assert ids == library.encode_ordinary(text), text
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.encode(docs.filter(F.lit(False)), ranks).count() == 0


def test_very_long_words(folder):
    ranks, library = rank_library(folder)
    rng = random.Random(3)
    word = "".join(rng.choices("etaoinshrdlu", k=100_000))
    for part in (word, "a" * 100_000, word[:300], " " + word[:40]):
        assert byte_bpe.merge_word(part.encode(), ranks) == library.encode_ordinary(part)


def test_tokenizer_without_special_tokens(folder):
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        rules = json.load(file)
    rules["added_tokens"] = []
    counter = token_counts.PrefixCounter(json.dumps(rules))
    number = counter[b"hello"]
    assert counter.tables()[3][number] == 1


def test_encoded_documents(spark, folder, sf_dir):
    _, library = rank_library(folder)
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    got = byte_bpe.run_encode(spark, sf_dir).collect()
    assert len(got) == len(docs)
    for row in got:
        ids = library.encode_ordinary(docs[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()


def count_library(folder):
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    return lambda text: len(library.encode(text or "", add_special_tokens=False).ids)


def test_counts_of_texts_and_prefixes_equal_those_of_the_library(spark, folder):
    count = count_library(folder)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        spec = file.read()
    for row in token_counts.prefix_counts(docs, spec).collect():
        text = (rows[row.doc_id][1] or "").encode()
        assert (row.n_bytes, row.n_tokens) == (len(text), count(text.decode())), text
        words = text.split()
        for i in range(0, len(words), 7):
            assert row.counts[i] == count(b" ".join(words[:i + 1]).decode())
    assert token_counts.prefix_counts(docs.filter(F.lit(False)), spec).count() == 0
    counter = token_counts.PrefixCounter(spec)
    for word in ("international", "zxqvbnm", "unbelievableness"):
        assert counter.word_prefixes(word) == [count(word[:i]) for i in range(1, len(word) + 1)]


def test_cuts_and_budgets_inside_words(spark, folder):
    count = count_library(folder)
    # Made-up texts: without spaces, with combining marks, and with special strings behind punctuation.
    rows = list(enumerate(["今天天气很好，我们去公园散步吧。" * 3, "function(a,b){return a.value+b['re']}", "e\u0301te\u0301 a\u0327\u0301b", "a!!<|endoftext|>!x", "we'll unbelievableness  ok",
                           *(t for t in texts()[:60] if t and len(t) < 200)]))
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        spec = file.read()
    counter = token_counts.PrefixCounter(spec)
    for row in token_counts.prefix_counts(spark.createDataFrame(rows, "doc_id long, text string"), spec).collect():
        text = rows[row.doc_id][1]
        cuts = [len(text[:i].encode()) for i in range(len(text) + 1)]
        tokens = [count(text[:i]) for i in range(len(text) + 1)]
        assert [counter.tokens_before(text.encode(), c, row.word_ends, row.word_counts) for c in cuts] == tokens, text
        for budget in range(0, row.n_tokens + 1, 3):
            most = max(c for c, t in zip(cuts, tokens) if t <= budget)
            assert counter.budget_end(text.encode(), budget, row.word_ends, row.word_counts) == most, (text, budget)


def test_counted_documents(spark, folder, sf_dir):
    count = count_library(folder)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    got = token_counts.run_prefix_counts(spark, sf_dir).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: count(t) for i, t in docs.items()}
