import json
import os
import random

import pytest
from tokenizers import Tokenizer

from jsonloom.llm import token_counts
from jsonloom.llm.token_counts import Counter, count_tokens, document_token_counts, parts


def library(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def spec(name="byte_bpe_50k.json"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_documents_count_as_the_library_counts_them(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    tokenizer = library()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_token_counts(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 1024)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_add_up_to_the_whole(name):
    draw = random.Random(5)
    letters = [*"aB '1s.,!Øɏɐ\n\t\r 。，你好\x1c\x1f\x0b\x85  　​é", "<|endoftext|>", "'ll"]
    counter, tokenizer = Counter(spec(name)), library(name)
    for _ in range(3000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 16)))
        want = len(tokenizer.encode(text, add_special_tokens=False).ids)
        cut = parts(text, draw.randint(1, 5))
        assert "".join(cut) == text
        assert counter([text]) == [want] and counter([text, None, text]) == [want, 0, want]
        if counter.divisible:
            assert sum(counter.words(cut)) == want


def test_a_word_is_counted_once_whatever_follows_it():
    counter = Counter(spec())
    text = "so, so so. Größer so! so\n"
    assert counter([text, None, ""]) == [len(library().encode(text, add_special_tokens=False).ids), 0, 0]
    assert set(counter.seen) == {"so", " so", " Größer", ",", ".", "!", "\n"}


@pytest.mark.parametrize("special", ["end", " end", "a.b", "<end>"])
def test_special_tokens_are_found_inside_words(special):
    rules = json.loads(spec())
    rules["added_tokens"].append({**rules["added_tokens"][0], "id": 50257, "content": special})
    text = "the bending end a.b <end> ends."
    want = len(Tokenizer.from_str(json.dumps(rules)).encode(text, add_special_tokens=False).ids)
    assert Counter(json.dumps(rules))([text, text]) == [want, want]


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "PART", 1000)
    long = "Wörter und 123 Zahlen, <|endoftext|> 世界。你好  \n" * 60_000
    texts = [None, "", " ", long, "x" * 300_000, "same", "same"]
    df = spark.createDataFrame([(i if i < 5 else None, t, "kept") for i, t in enumerate(texts)], "id int, text string, n_tokens string")
    got = count_tokens(df).collect()
    tokenizer = library()
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert sorted(r.n_tokens for r in got) == sorted(want) and len(long) > 2_000_000
    assert count_tokens(df.limit(0)).columns == ["id", "text", "n_tokens"] and count_tokens(df.limit(0)).count() == 0
